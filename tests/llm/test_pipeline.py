import shutil

import pyarrow.parquet as pq

import corpus_pipeline
from fleetframe.llm import jobs
from fleetframe.llm.frames import checkpoint_and_cleanup
from tests.llm.texts import replace_random_words, make_df, generate_text


def test_each_stage_affects_only_its_target_rows(spark, corpus_dir):
    benchmark_text = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    # The insults and the email address are synthetic test data.
    texts = {
        1: generate_text(1, 200),
        2: generate_text(1, 200),
        3: replace_random_words(generate_text(1, 200), 1, 2),
        4: f"{generate_text(4, 20)} you stupid idiot and worthless clown {generate_text(5, 20)}",
        5: f"{generate_text(6, 50)}\n{benchmark_text}",
        6: "write to jo@example.org",
        7: None,
        8: "",
        9: generate_text(9, 100_000),
        None: "no id",
    }
    rows = [
        (doc_id, text, None, f"source {doc_id}", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = make_df(
        spark,
        [*rows, rows[0]],
        schema,
        clashing=["toxicity", "class_id", "item_id", "pii", "ids"],
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{4}, {2, 3}, {5}, set()]
    ):
        docs_df = checkpoint_and_cleanup(stage(spark, docs_df, corpus_dir))
        expected_ids -= dropped_ids
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.select("doc_id").collect()}
            == expected_ids
        )
    assert docs_df.count() == len(expected_ids)
    changed_rows = [
        row
        for row in docs_df.select("doc_id", "text", "n_chars").collect()
        if row.text != texts[row.doc_id]
    ]
    assert changed_rows == [(6, "write to <EMAIL>", 16)]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert {
        doc_id
        for row in packed_df.select("doc_ids").collect()
        for doc_id in row.doc_ids
    } == expected_ids


def test_empty_input_returns_no_sequences(spark, corpus_dir, tmp_path):
    for table in ("labels", "benchmark"):
        shutil.copy(f"{corpus_dir}/{table}.parquet", tmp_path)
    jobs.read(spark, corpus_dir, "documents").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
