import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fleetframe.llm import jobs
from fleetframe.llm.jaccard import JaccardJoin
from tests.llm.texts import replace_random_words, make_df, generate_text


def brute_force_similar_pairs(texts):
    """Return the Jaccard similarity of each pair of document ids that scores at least 0.8."""
    inverted_index, sizes = defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        words = text.lower().split()
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    similarities = {
        (a, b): overlap / (sizes[a] + sizes[b] - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_clusters(texts):
    edges = brute_force_similar_pairs(texts)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while cross_cluster_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in cross_cluster_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(itertools.chain(*edges))
    return sorted((doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts)


def make_skewed_texts():
    """Build a skewed corpus: near duplicates, exact duplicates, a long similarity chain and texts sharing a passage."""
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    texts = [replace_random_words(base_text, n, 1 + n % 4) for n in range(120)] + [
        replace_random_words(base_text, 0, 1)
    ] * 100
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [f"{generate_text(3, 60)} {generate_text(n, 25)}" for n in range(100, 200)]
    return {n * 7919 % 1009: text for n, text in enumerate(texts)}


def test_sample_clusters_match_brute_force(spark, corpus_dir, corpus):
    assert sorted(
        jobs.join_similar_documents(spark, corpus_dir).collect()
    ) == brute_force_clusters(corpus)


def test_split_buckets_and_tiles_count_each_pair_exactly_once(spark):
    texts = make_skewed_texts()
    join = JaccardJoin(bucket_rows=8, task_rows=40, block_shingles=10_000)
    docs = make_df(spark, list(texts.items()))
    assert sorted(join.classes(docs).drop("copy_of").collect()) == brute_force_clusters(
        texts
    )
    distinct_texts = {
        doc_id: text
        for text, doc_id in {
            t: n for n, t in sorted(texts.items(), reverse=True)
        }.items()
    }
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(distinct_texts).items()
    ]
    assert sorted(join.links(docs).collect()) == sorted(expected)


def test_pair_counts_are_exact_for_large_near_duplicate_cluster(spark):
    n, base_text = 60_000, generate_text(6, 60)
    near_duplicates = spark.range(n).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(f"{base_text} "), "id").alias("text"),
    )
    borderline_docs = make_df(
        spark,
        [
            (n, f"{base_text} {generate_text(7, 12)}"),
            (n + 1, f"{base_text} {generate_text(8, 20)}"),
        ],
    )
    cluster_counts = (
        JaccardJoin()
        .classes(near_duplicates.union(borderline_docs))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert sorted(cluster_counts.collect()) == [(0, n, n + 1), (n + 1, 0, 1)]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 150_000)
    words = generate_text(5, 14).split()
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Two words"),
        (4, "Two words"),
        (5, "two\n WORDS"),
    ]
    rows += [
        (6, long_text),
        (7, replace_random_words(long_text, 1, 100)),
        *((8 + n, " ".join(words[: 14 - 2 * n])) for n in range(3)),
    ]
    docs = make_df(spark, rows, clashing=["id", "check", "class_id", "size", "a.b"])
    assert sorted(JaccardJoin().classes(docs).collect()) == [
        *((n, n, 0, n) for n in (1, 2, 3)),
        *((n, 4, 1, 4) for n in (4, 5)),
        *((n, 6, 1, n) for n in (6, 7)),
        *((n, 8, 1, n) for n in (8, 9)),
        (10, 10, 0, 10),
    ]
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(
        row.doc_id for row in deduplicated.select("doc_id").collect()
    ) == Counter([None, 1, 2, 3, 4, 6, 8, 10])


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(make_df(spark, [])).isEmpty()
