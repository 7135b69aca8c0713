"""Small test corpora. All texts, languages and credentials are synthetic."""

import random
import re

from footfall.schemas import LONG, TEXT, build_schema
from tests.samples import make_df

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT)

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti st ing".split(),
    "south": "que ción ado os as ra ie mi ta ga bo ja ll ñ ez ue co ar".split(),
    "east": "ко ва ло ни ст ра ме ль чи зу ды пе жа".split(),
}

# Column names that the operators use in intermediate or final results.
CONFLICTING_COLUMN_NAMES = """key row count size copies label rank chunks runs node signature number place draw uniform weight
    block content keeper Kept score counts secrets rejected n_lines a.b""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, num_words, language="north"):
    """Generate a text of ``num_words`` synthetic words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, each optionally followed by a language and a source."""
    return make_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"map('{name}', 1) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def make_edge_case_rows():
    """Build rows with nulls in every column; empty, blank, Unicode and very long texts; extreme IDs; and duplicate IDs and rows."""
    rng = random.Random(1)
    typical_text = generate_text(rng, 60)
    long_text = "\n".join(generate_text(rng, 40) for _ in range(1500))
    return [
        (1, None, None, None),
        (2, "", "north", "a"),
        (3, " \t\r\n\x0b\x0c", "north", None),
        (4, "one", None, "a"),
        (5, "Ünï 😀 cödé no break\x00 İ ß", "south", "é"),
        (6, typical_text, "north", "a"),
        (6, typical_text, "north", "a"),
        (6, generate_text(rng, 30), "north", "b"),
        (None, typical_text, "north", "b"),
        (None, generate_text(rng, 25), None, None),
        (None, None, None, None),
        (-(2**63), long_text, "north", "b"),
        (2**63 - 1, long_text + " end", "north", "B"),
        (7, "x" * 50_000, "north", ""),
        (8, "123 456 !!!", "north", "a"),
    ]


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0
