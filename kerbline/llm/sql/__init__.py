"""Reference DuckDB SQL that defines the expected results of selected corpus queries."""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8").strip()


ARCHIVED_PAYLOADS = _read_sql("archived_payloads")
SHINGLE_COMPONENTS = _read_sql("shingle_components")
URL_VERDICTS = _read_sql("url_verdicts")
