"""Line deduplication tests using injected boilerplate and a Python reference. Emails are fake."""

import math
import re
from collections import Counter, defaultdict

import pytest

from kerbline.llm import line_dedup
from kerbline.llm.line_dedup import TemplateConfig, drop_recurring_lines
from kerbline.runtime.scratch import ScratchSpace
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    to_multiset,
    table,
)


def mask_tokens(line):
    tokens = tuple(
        "<*>" if re.search("[0-9@]", token) else token for token in line.split()
    )
    return tuple(line.split()) if set(tokens) == {"<*>"} else tokens


def reference_template_vote(variants, rules):
    variants_by_field = defaultdict(set)
    templates = defaultdict(set)
    branches = defaultdict(set)
    fields = {
        tokens: list(enumerate(tokens))[rules.leading_tokens :] for tokens in variants
    }
    for tokens in variants:
        for field in fields[tokens]:
            variants_by_field[field].add(tokens)
    for tokens in variants:
        ranked_fields = sorted(
            fields[tokens], key=lambda field: -len(variants_by_field[field])
        )
        min_matches = math.ceil(len(ranked_fields) * rules.similarity)
        templates[tuple(ranked_fields[:min_matches])].add(tokens)
        for field in ranked_fields[min_matches - 1 :]:
            branches[frozenset(variants_by_field[field])].add(tokens)
    return list(templates.values()), list(branches.values())


def reference_line_dedup(rows, rules):
    leaves, texts_by_variant, boilerplate = defaultdict(set), defaultdict(set), set()
    lines = [
        (text, mask_tokens(line))
        for _, text in rows
        for line in text.split("\n")
        if line.strip()
    ]
    for text, tokens in lines:
        leaves[len(tokens), tokens[: rules.leading_tokens]].add(tokens)
        texts_by_variant[tokens].add(text)
    for leaf in leaves.values():
        for node in [leaf, *reference_template_vote(leaf, rules)[1]]:
            for cluster in reference_template_vote(node, rules)[0]:
                if (
                    len(
                        {
                            text
                            for tokens in cluster
                            for text in texts_by_variant[tokens]
                        }
                    )
                    >= rules.min_documents
                ):
                    boilerplate |= cluster

    def should_keep(line):
        return mask_tokens(line) not in boilerplate

    return Counter(
        (n, "\n".join(filter(should_keep, text.split("\n")))) for n, text in rows
    )


def test_removes_templated_boilerplate_and_keeps_body_text(spark):
    generator = TextGenerator(1)
    bodies = [generator.text(6) for _ in range(40)]
    rows = [
        (
            n,
            f"Page {n} of 40\n{body}\nWritten by {name} for the weekly paper, {name}@example.org",
        )
        for n, (body, name) in enumerate(zip(bodies, generator.words(40)))
    ]
    result = drop_recurring_lines(table(spark, rows))
    assert to_multiset(result, "doc_id", "text", "dropped_lines") == Counter(
        (n, body, (0, body.count("\n") + 2)) for n, body in enumerate(bodies)
    )
    assert not re.search("Python|Arrow|Pandas", result._jdf.queryExecution().toString())


def digits_to_letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_byline(template_id, name_id, town_id=None):
    """Build a synthetic eight-token byline without digits. All bylines map to the same leaf."""
    words = [
        f"{stem}-{digits_to_letters(template_id)}"
        for stem in ("in", "the", "local", "news", "desk")
    ]
    last_token = words[-1] if town_id is None else f"town-{digits_to_letters(town_id)}"
    return " ".join(
        ["Posted", "by", f"name-{digits_to_letters(name_id)}", *words[:-1], last_token]
    )


DENSE_LEAF_CASES = {
    "five templates": [make_byline(n % 5, n) for n in range(50)],
    "small beside hot": [make_byline(int(n < 5), n) for n in range(300)],
    "one among unrelated lines": [make_byline(0, n) for n in range(5)],
    "names outvote constants": [make_byline(n // 5, n % 5, n % 29) for n in range(150)],
    "one line has a popular name": [
        *(make_byline(0, 0, town_id) for town_id in range(100)),
        *(make_byline(1, name_id) for name_id in range(8)),
    ],
}


@pytest.mark.parametrize("case", DENSE_LEAF_CASES)
def test_detects_all_recurring_templates_in_a_leaf(spark, case):
    unrelated = [make_byline(n, n) for n in range(1000, 1040)]
    below_threshold = [make_byline(2000, name_id) for name_id in range(4)]
    lines = DENSE_LEAF_CASES[case] + unrelated + below_threshold
    result = drop_recurring_lines(table(spark, enumerate(lines))).where("text != ''")
    assert to_multiset(result, "text") == Counter(
        (line,) for line in unrelated + below_threshold
    )


@pytest.mark.parametrize(
    "rules", [TemplateConfig(), TemplateConfig(1, 0.5, 3), TemplateConfig(0, 1, 2)]
)
def test_matches_reference_on_random_lines(spark, as_if_large, rules):
    rng = TextGenerator(2).random

    def make_line():
        tokens = rng.choices(
            [*"abcdefgh", "7", "x9"], [20, 9, *[1] * 8], k=rng.randint(0, 9)
        )
        return rng.choice([" ", " \t"]).join(tokens)

    rows = [
        (n, "\n".join(make_line() for _ in range(rng.randint(1, 7))))
        for n in range(150)
    ]
    result = to_multiset(
        drop_recurring_lines(table(spark, rows), rules), "doc_id", "text"
    )
    assert result == reference_line_dedup(rows, rules) != Counter(rows)


def test_voting_on_small_nodes_avoids_token_shuffle(spark, as_if_large, monkeypatch):
    plans, original_save = [], ScratchSpace.save

    def capture_plan_and_save(scratch, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_save(scratch, rows)

    monkeypatch.setattr(ScratchSpace, "save", capture_plan_and_save)
    lines = DENSE_LEAF_CASES["names outvote constants"]
    assert to_multiset(
        drop_recurring_lines(table(spark, enumerate(lines))), "text"
    ) == {("",): len(lines)}
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", "\n".join(plans))
    assert shuffle_keys
    for keys in shuffle_keys:
        assert "field#" not in keys and "needed#" not in keys


@pytest.mark.parametrize("node_bytes", [0, 500], ids=["all nodes", "some nodes"])
def test_voting_on_oversized_nodes_matches_reference(
    spark, as_if_large, monkeypatch, node_bytes
):
    monkeypatch.setattr(line_dedup, "_NODE_BYTES", node_bytes)
    rng = TextGenerator(4).random

    def make_line():
        return " ".join(rng.choices("abcdefgh", [20, 9, *[1] * 6], k=rng.randint(5, 9)))

    rows = [(n, "\n".join(make_line() for _ in range(5))) for n in range(150)]
    result = to_multiset(drop_recurring_lines(table(spark, rows)), "doc_id", "text")
    assert result == reference_line_dedup(rows, TemplateConfig()) != Counter(rows)


@pytest.mark.parametrize("keep_first", [False, True])
def test_handles_edge_case_rows(spark, keep_first):
    expected_first = "Menu\nfirst" if keep_first else "first"
    long_line = " ".join(TextGenerator(3).words(100_000))
    cases = [
        *[
            (1, None, None),
            (2, "", ""),
            *[(3, "Menu\nfirst", expected_first)] * 2,
            (4, "Menu", ""),
        ],
        *[
            (None, "\n Menu\r\n\nkept\n", "\n\nkept\n"),
            (5, "Menu\n" * 50_000 + long_line, long_line),
        ],
        *[(n, "only exact copies", "only exact copies") for n in range(10, 15)],
        *[(n, f"{n} {n}", f"{n} {n}") for n in range(20, 25)],
    ]
    documents = table(spark, [case[:2] for case in cases])
    result = drop_recurring_lines(
        documents, TemplateConfig(min_documents=3), keep_first
    )
    assert_extra_columns_preserved(result)
    assert to_multiset(result, "doc_id", "text") == Counter(case[::2] for case in cases)


def test_handles_empty_input(spark):
    assert drop_recurring_lines(table(spark, [])).isEmpty()
