"""Small corpora and plain versions of shared steps. All texts are made up for the tests."""

import random
import re
import string
from collections import Counter
from itertools import combinations

from kerbline.runtime.literal import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = "row_key _______found count size item line tokens block words offset start rows".split()


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame from the rows, with ``COLLIDING_COLUMNS`` appended."""
    extra_schema = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
    padded_rows = [(*row, *COLLIDING_COLUMNS) for row in rows]
    return literal_table(spark, padded_rows, f"{schema}, {extra_schema}").repartition(3)


def to_multiset(df, *columns):
    """Collect the rows into a multiset, optionally selecting only the given columns."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_extra_columns_preserved(df):
    assert set(to_multiset(df, *COLLIDING_COLUMNS)) <= {tuple(COLLIDING_COLUMNS)}


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))


class TextGenerator:
    """Generate random text from syllables, with a skewed word frequency distribution."""

    def __init__(self, seed, syllables="ka ri mo ta len su do vi ne ba chu po"):
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, num_words):
        lengths = self.random.choices([1, 2, 3, 4], [2, 3, 4, 2], k=num_words)
        return [
            "".join(self.random.choices(self._syllables, k=length))
            for length in lengths
        ]

    def sentence(self, num_words=None):
        return (
            " ".join(self.words(num_words or self.random.randint(4, 16))).capitalize()
            + "."
        )

    def text(self, num_sentences):
        separators = self.random.choices([" ", "\n"], [4, 1], k=num_sentences)
        return "".join(self.sentence() + separator for separator in separators).strip()

    def edited(self, words, num_edits):
        """Return a copy of the words with random substitutions, deletions and insertions."""
        words = list(words)
        for _ in range(num_edits):
            index = self.random.randrange(len(words))
            num_deleted, num_inserted = self.random.choice([(1, 1), (1, 0), (0, 1)])
            words[index : index + num_deleted] = self.words(num_inserted)
        return words


def links_and_components(ids, is_match):
    """Return each row's degree and its connected component's minimum ID by comparing all pairs."""
    neighbours = [[] for _ in ids]
    for left, right in combinations(range(len(ids)), 2):
        if is_match(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    component_ids = {}
    for row in range(len(ids)):
        if row not in component_ids:
            visited = frontier = {row}
            while frontier:
                frontier = {
                    other for node in frontier for other in neighbours[node]
                } - visited
                visited = visited | frontier
            min_id = min(
                (ids[node] for node in visited if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [(len(neighbours[row]), component_ids[row]) for row in range(len(ids))]
