"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "fi": "kka llä inen ssa uu yö ti va mä jo ksi ää".split(),
    "ru": "про ни ка ст во ли щий ет да жу ом".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    doc_key kept n_words distance cohort term terms position node root size shard slot digest
    host wrapper spans payload original anchor start length piece offset score removed count
""".split()


def generate_text(seed, num_words=120, lang="en"):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def replace_random_words(text, num_replacements, seed=0):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, rows, schema):
    """Build a 3-partition DataFrame with conflicting extra columns; trailing fields are optional."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark, rows):
    return table(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents():
    """Return null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_row = (9001, generate_text("repeated"), "en", "web")
    return [
        duplicate_row,
        duplicate_row,
        (9002, None, None, None),
        (9003, "", "en", None),
        (9004, " \t\n\r ", None, "web"),
        (9005, generate_text("long", 30_000), "en", "web"),
        (9006, generate_text("first of an id"), "en", "web"),
        (9006, generate_text("second of an id"), "en", "web"),
        (9007, "x" * 70_000, "en", "web"),
        (9008, "É İ \x00 😀\x1c\x85", "en", "web"),
        (None, generate_text("no id"), "en", "web"),
    ]


def write_input_tables(spark, data_dir, **tables):
    """Write each table as Parquet under `data_dir` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
