"""Small synthetic corpora and reference implementations for testing the operators."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ing tion".split(),
    "de": "ch sch ein ung keit heit ver ge be ü ö ä tz pf lich ach".split(),
    "fr": "é è eau eux que oi ai ou le ment elle ç ier tre ré".split(),
}
# Column names that the operators use internally.
CLASHING_NAMES = (
    "key row node root value draw sampled probability removed n_tokens kept slot kinds start "
    "score source_level _slot _word _bits"
).split()


def generate_text(seed, num_words=120, lang="en", line_words=None):
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    step = line_words or num_words
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def apply_random_edits(text, num_edits, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng, characters = random.Random(seed), list(text)
    for _ in range(num_edits):
        characters[rng.randrange(len(characters))] = rng.choice(alphabet)
    return "".join(characters)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Two WORDS",
    "ÉCOLE École ΟΔΟΣ İstanbul é ́a",
    "no break space \x1c\x85 nul\x00byte \x01 \x01\x01 a\x01",
    "😀 emoji 👩‍👩‍👧 日本語のテキスト ሰላም ▁mark ▁",
    "it's <|endoftext|> and <s> 12345,67\r\nnext line\n\n\n",
    "long" * 3000,
    generate_text("long", 40_000, line_words=700),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text("no id")),
    (None, None),
    *[(-(1 << 63), generate_text("repeated row"))] * 2,
    ((1 << 63) - 1, generate_text("one id")),
    ((1 << 63) - 1, generate_text("two texts")),
]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).coalesce(num_partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def component_labels(items, is_linked):
    """Label each item with the lowest index in its connected component, by comparing all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        linked_labels = {labels[j] for j in range(i) if is_linked(item, items[j])} | {i}
        if len(linked_labels) > 1:
            labels = [
                min(linked_labels) if label in linked_labels else label
                for label in labels
            ]
    return labels


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_broadcast_inputs(df):
    """Return the names of the physical plan nodes that feed a broadcast exchange."""
    node_names, broadcast_indent = set(), None
    for line in get_executed_plan(df).splitlines():
        node = line.lstrip(" :+-")
        indent = len(line) - len(node)
        if broadcast_indent is not None and indent > broadcast_indent:
            node_names.add(node.split()[0])
        else:
            broadcast_indent = indent if node.startswith("BroadcastExchange") else None
    return node_names
