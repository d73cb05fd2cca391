import duckdb
import pytest

from fleetframe.llm import decontamination, jobs
from tests.llm.texts import make_df, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"

# All questions and names are synthetic test data.
QUESTION_TEMPLATE = "{0} walks {2} {4} to school and {1} walks {3} {4} to work. How much further does {0} walk than {1} does?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ada", 12, 7, "miles")
SHORT_QUESTION = "What is the capital of Freedonia?"
LONG_PASSAGE = generate_text(1, 60)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, LONG_PASSAGE),
    (4, None),
    (5, ""),
    (6, "the end"),
    (7, "1 2 3 4 5"),
]

CASES = {
    "as it is": (ORIGINAL_QUESTION, (1, "verbatim")),
    "in one case and without signs": (
        ORIGINAL_QUESTION.upper().replace(".", "\n"),
        (1, "verbatim"),
    ),
    "with other values": (
        QUESTION_TEMPLATE.format("Mary Jane", "Éric", "3.5", "twenty", "km"),
        (1, "reparameterised"),
    ),
    "with names that change their roles": (
        ORIGINAL_QUESTION.replace("does Tom walk than Ada", "does Bo walk than Cy"),
        None,
    ),
    "with two names made one": (
        QUESTION_TEMPLATE.format("Bo", "Bo", 1, 2, "km").replace(
            "km to work", "feet to work"
        ),
        None,
    ),
    "with words for numbers": (
        QUESTION_TEMPLATE.format("Tom", "Ada", "many", "few", "miles").replace(
            "further", "less"
        ),
        None,
    ),
    "twice with different values": (
        QUESTION_TEMPLATE.format("Bo", "Cy", 1, 2, "km")
        + QUESTION_TEMPLATE.format(" Di", "Ed", 3, 4, "feet"),
        (1, "reparameterised"),
    ),
    "shorter than a window": (
        "What is the capital of Sylvania",
        (2, "reparameterised"),
    ),
    "in part": (" ".join(LONG_PASSAGE.split()[20:33]), (3, "verbatim")),
    "in too small a part": (" ".join(LONG_PASSAGE.split()[20:32]), None),
    "with words put in": (
        " ".join(
            [*LONG_PASSAGE.split()[:9], "as", "we", "know", *LONG_PASSAGE.split()[9:18]]
        ),
        (3, "verbatim"),
    ),
    "too plain to tell": ("the end 1 2 3 4 5 6", None),
}


@pytest.mark.parametrize(
    "broadcast_bytes", [decontamination.BROADCAST_THRESHOLD_BYTES, 0]
)
def test_detects_and_classifies_leaks(spark, broadcast_bytes):
    rows = [
        (name, f"{generate_text(n, 20)} {text} {generate_text(-n, 5)}")
        for n, (name, (text, _)) in enumerate(CASES.items(), 100)
    ]
    docs = make_df(spark, rows, "doc_id string, text string")
    benchmark = make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    leaks = decontamination.find_leaks(
        docs, benchmark, broadcast_bytes=broadcast_bytes
    ).collect()
    expected = [(name, *leak) for name, (_, leak) in CASES.items() if leak]
    assert sorted((row.doc_id, row.item_id, row.kind) for row in leaks) == sorted(
        expected
    )


def test_sample_leaks_match_duckdb_text_search(spark, corpus_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
        )
    expected = connection.execute(decontamination.VERBATIM_LEAKS_SQL).fetchall()
    actual = (
        jobs.find_benchmark_leaks(spark, corpus_dir)
        .select("doc_id", "item_id")
        .collect()
    )
    assert len(expected) > 10 and sorted(actual) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ORIGINAL_QUESTION),
        (1, None),
        (2, ""),
        (3, SHORT_QUESTION),
        (3, SHORT_QUESTION),
        (4, f"{'Word ' * 200_000}and {ORIGINAL_QUESTION}"),
    ]
    docs = make_df(spark, rows, clashing=["key", "tokens", "item_id", "window"])
    leaks = decontamination.find_leaks(
        docs,
        make_df(
            spark,
            [*BENCHMARK, (None, SHORT_QUESTION)],
            BENCHMARK_SCHEMA,
            clashing=["doc_id"],
        ),
    )
    assert {(row.doc_id, row.item_id) for row in leaks.collect()} == {
        (None, 1),
        (3, 2),
        (3, None),
        (4, 1),
    }
    clean_docs = decontamination.drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns and sorted(
        row.doc_id for row in clean_docs.collect()
    ) == [1, 2]


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    docs = make_df(
        spark,
        [
            (None, ORIGINAL_QUESTION),
            (None, "clean"),
            (1, ORIGINAL_QUESTION),
            (1, "clean too"),
        ],
    )
    leaks = decontamination.find_leaks(
        docs, make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert set(decontamination.drop_contaminated(docs, leaks).collect()) == {
        (None, "clean"),
        (1, "clean too"),
    }


def test_empty_tables_have_no_leaks(spark):
    assert decontamination.find_leaks(
        make_df(spark, []), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
    assert decontamination.find_leaks(
        make_df(spark, [(1, ORIGINAL_QUESTION)]), make_df(spark, [], BENCHMARK_SCHEMA)
    ).isEmpty()
