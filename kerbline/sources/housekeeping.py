"""Table maintenance: compact small parts and find unreferenced directories in a target."""

from __future__ import annotations

from kerbline.operators.shaping import union_by_name
from kerbline.runtime.sizing import input_bytes
from kerbline.sources.store import TableStore

SMALL_PART_BYTES = 2**30


def compact_small_parts(
    store: TableStore, table: str, below: int = SMALL_PART_BYTES
) -> None:
    """Compact the table's small parts into one and commit it. Rows and large parts are unchanged.

    The caller must hold the target's writer lease.
    """
    parts = store.parts(table)
    small_parts = [
        part for part in parts if input_bytes(store.read_parts(part)) < below
    ]
    if len(small_parts) > 1:
        df = union_by_name(map(store.read_parts, small_parts))
        compacted = store.write(table, df.hint("rebalance"))
        store.require_rows(df.count(), compacted)
        store.commit(
            replace={
                table: [*(part for part in parts if part not in small_parts), compacted]
            }
        )


def list_unreferenced_folders(store: TableStore) -> list[str]:
    """List directories from replaced or incomplete writes that are not in the latest commit.

    They can be deleted once no reader of an older version or derived target needs them. An active
    writer's directories would appear unreferenced, so this raises if the writer lease is taken.
    """
    with store.writing():
        root = f"{store.folder}/"
        paths = (part.path for table in store.tables() for part in store.parts(table))
        referenced = {tuple(path.removeprefix(root).split("/")[:2]) for path in paths}
        return sorted(
            f"{root}{table}/{name}"
            for table in store.tables()
            if (store.folder / table).exists()
            for name in (store.folder / table).modification_times()
            if (table, name) not in referenced
        )
