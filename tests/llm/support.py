"""Helpers for building small test corpora and computing reference results in Python. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    " Leading and  double  spaces ",
    "ÉCOLE école İstanbul STRASSE straße",
    "no break and　wide \u0085 \x1c spaces  here",
    "日本語のテキスト、空白なし。🙂🙂",
    "a literal ▁ mark, a \x00 byte, <s> and <|endoftext|> too",
    "it's 'quoted', isn't it?!\r\nWe'll see...\n\n\nDone.\n",
]

# Column names that collide with the operators' internal columns or are tricky to reference.
CONFLICTING_COLUMNS = [
    "row",
    "size",
    "group",
    "identity",
    "copies",
    "kept",
    "score",
    "count",
    "col",
    "_0",
    "a.b",
    "text_hash",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words, vocabulary=2000):
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "so", "vel", "a", "is", "no"]
    sampled_words = [
        "".join(syllables[int(digit)] for digit in str(int(vocabulary ** rng.random())))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_document_rows(texts, **columns):
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark, rows, partitions=3):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def write_documents(folder, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def read_rows(folder, table="documents"):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def query_duckdb_by_id(folder, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return {
            row["doc_id"]: row
            for row in connection.sql(sql).to_arrow_table().to_pylist()
        }


def capture_physical_plans(spark, action):
    """Run ``action`` and return the physical plans of all queries it triggers."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = get_executions().last().executionId()
    action()
    newest_first = get_executions().reverseIterator()
    plans = []
    while (execution := newest_first.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())
    return "\n".join(plans)
