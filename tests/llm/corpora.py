"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = """
    doc_order text_hash document row count start end anchor anchors spans numbers number line line_hash host node
    component first length key exact edits items sketch measures summary removed_lines draw chunk position
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\n",
    "a",
    "It's we'll THEY'RE I'M don't ''s ' ll",
    "tabs\tand\vothers\fhere\r\nnext  two   three \n x ",
    "no\xa0break \x85next\u2003em \u3000wide  \xa0x \x1c\x1f sep \u200b\ufeff zero\x00nul",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ ﬁ e\u0301 \u0301a A\u030a",
    "漢字かな交じり文、句読点。한국어 текст نص 👩\u200d👩\u200d👧 🇩🇪 𝒳 ½ Ⅷ ٣",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|><|endoftext|><|endoftext|>!",
    "12345 3.14 #*$%&|<> ----------- ....... aaaaaaaaaaaaa",
    "a" * 101,
    "ab" * 400,
    "la " * 300,
    " " * 700 + "x" + "\n" * 300,
    "é" * 333,
]


class TextGenerator:
    """Seeded generator of random words, sentences and edits."""

    def __init__(self, seed, syllables="ka lo mi ré su tan vö zi ba de"):
        self.random = random.Random(seed)
        self.syllables = syllables.split()

    def word(self):
        return "".join(self.random.choices(self.syllables, k=self.random.randint(1, 4)))

    def words(self, count):
        return " ".join(self.word() for _ in range(count))

    def text(self, num_lines=4, words_per_line=25):
        return "\n".join(
            self.words(words_per_line).capitalize() + "." for _ in range(num_lines)
        )

    def edited(self, items, num_edits, make_item):
        items = list(items)
        for _ in range(num_edits):
            index, (num_removed, num_added) = self.random.randrange(
                len(items)
            ), self.random.choice([(1, 1), (1, 0), (0, 1)])
            items[index : index + num_removed] = [make_item()] * num_added
        return items

    def reworded(self, text, num_edits):
        return " ".join(self.edited(text.split(" "), num_edits, self.word))

    def misspelt(self, line, num_edits):
        return "".join(
            self.edited(line, num_edits, lambda: self.random.choice("aeiké😀"))
        )


def generate_mixed_corpus(seed=0):
    """Generate a corpus with edge-case texts, exact and near duplicates, shared passages and one very long text.

    It also contains null IDs, duplicate IDs and duplicate rows.
    """
    generator = TextGenerator(seed)
    texts = [generator.text() for _ in range(30)]
    passage = generator.words(60)
    boilerplate = generator.words(9)
    texts += [texts[0]] * 4 + [texts[1].upper(), texts[2].replace(" ", "  ")]
    texts += [generator.reworded(texts[i % 6], i // 6) for i in range(36)]
    texts += [generator.misspelt(texts[7], num_edits) for num_edits in (1, 3, 6, 9)]
    texts += [
        f"{generator.words(30)} {passage[offset:]} {generator.words(offset)}"
        for offset in range(0, 300, 25)
    ]
    texts += [
        f"{generator.text(2)}\n{boilerplate}\n{generator.text(1)}" for _ in range(20)
    ]
    texts += (
        EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[-6:]
        + [f"{generator.text(400)}\n{texts[3]}\n{passage}\n{texts[3]}"]
    )
    generator.random.shuffle(texts)
    sources = ["a", "a", "b", None]
    rows = [
        (7 * i - 50, text, "xx", generator.random.choice(sources))
        for i, text in enumerate(texts)
    ]
    unique_text_row = (9000, generator.text(), None, "a")
    invalid_id_rows = [
        (None, passage, None, None),
        (None, generator.text(), "xx", "a"),
        (rows[5][0], generator.text(), "xx", "b"),
    ]
    return [*rows, *rows[:8], unique_text_row, unique_text_row, *invalid_id_rows]


def documents(spark, rows):
    """Create a multi-partition DataFrame of documents from full row tuples or plain texts."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "xx", "a")
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(to_arrow_table(rows)).repartition(3)


def to_arrow_table(rows):
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        "map(1, 2) AS `odd.name`",
        *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row["odd.name"] == {1: 2} for row in rows)


def read_rows(folder, table="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def sorted_distinct_documents(rows):
    """Return the distinct ``(doc_id, text)`` pairs, sorted by ID with nulls last."""
    return sorted(
        dict.fromkeys(row[:2] for row in rows),
        key=lambda row: (row[0] is None, row[0] or 0),
    )


def split_words(text):
    return (text or "").encode().split()
