"""Test every query and the pipeline on sample tables, synthetic edge-case rows and empty tables."""

import hashlib
import math
import random
import zlib
from collections import Counter
from itertools import pairwise
from urllib.parse import urlsplit

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from nichemap.llm import queries, queries_sql
from nichemap.llm.minhash import Similarity
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_texts_with_duplicates,
    make_invalid_vectors,
    words,
)

# Expected leading columns of each query's output schema.
COLUMNS = {
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.similar_documents: "doc_id bigint, class_id bigint, n_links bigint",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.repeated_windows: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.packed_pieces: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    queries.repeated_bytes: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.encoded_documents: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.clustered_embeddings: "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, "
    "inertia bigint, centroid_sha256 string",
    queries.whitened_embeddings: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
    "explained double, identity_error double",
    queries.mixed_documents: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
}

TEXTS = make_texts_with_duplicates(3, 90) + ["too short"] * 40
SOURCES = [("Web", "books", None, "wiki")[n % 4] for n in range(len(TEXTS) - 44)] + [
    "farm"
] * 44
VECTORS = (
    np.random.default_rng(0)
    .normal(0, 0.2, (300, 64))
    .astype(np.float32)[np.minimum(np.arange(400), 299)]
)


def make_html_page(content: str) -> str:
    menu = "".join(
        f'<a href="/{word}">{word}</a> ' for word in words(random.Random(0), 99)
    )
    return f'<title>t</title><script>"</p> # #"</script><NAV id=top>{menu}</NAV><!-- {menu} --><p>{content} &copy;'


PROSE = " ".join(words(random.Random(1), 50))
SPAM = [
    make_html_page("thin"),
    make_html_page(f"<a>{PROSE} more</a> {PROSE}"),
    make_html_page(f"{PROSE} $$$ ###"),
    f"<script>{PROSE}",
    "",
]
PAGES = [
    (f"http://h{n % 3}.good{n % 7}.com/{n}", make_html_page(PROSE), False)
    for n in range(120)
]
PAGES += [(f"http://h{n % 4}.spam.com/{n}", SPAM[n % 5], True) for n in range(60)]
PAGES += [
    ("http://h0.good0.com/", make_html_page("thin"), True),
    ("http://h1.spam.com/fr/1", make_html_page(PROSE * 9_000), False),
]
PAGES += [
    ("http://new.spam.com/", None, None),
    ("http://a.example.org/es/1?x", make_html_page(PROSE), False),
    (None, "", True),
]


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    vectors = [*VECTORS.tolist(), *make_invalid_vectors(64)]
    vectors.remove([1.0] * 65)
    tables = {
        "documents": {"doc_id": range(len(TEXTS)), "text": TEXTS, "source": SOURCES},
        "labels": {"doc_id": range(-3, 60), "toxic": [0, 1, None] * 21},
        "embeddings": {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "pages": {
            "page_id": range(len(PAGES)),
            "url": [row[0] for row in PAGES],
            "html": [row[1] for row in PAGES],
        },
    }
    (tables_dir / "empty").mkdir()
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tables_dir / f"{name}.parquet")
        pq.write_table(pa.table(columns)[:0], tables_dir / f"empty/{name}.parquet")
    return str(tables_dir)


@pytest.fixture(params=["data_dir", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_document_texts(data_dir)


def read_document_texts(tables_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{tables_dir}/documents.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, odd_tables, query):
    result_df = query(spark, f"{odd_tables}/empty")
    assert (
        ", ".join(map(" ".join, result_df.dtypes)).startswith(COLUMNS[query])
        and result_df.collect() == []
    )


@pytest.mark.parametrize(
    "query, table, sql",
    [
        (queries.repeated_windows, "documents", queries_sql.WORDS_AFTER_DEDUPLICATION),
        (
            queries.clustered_embeddings,
            "embeddings",
            queries_sql.CLUSTERS_AFTER_THREE_PASSES,
        ),
    ],
    ids=["repeated_windows", "clustered_embeddings"],
)
def test_query_matches_reference_sql(spark, tables, query, table, sql):
    connection = duckdb.connect().execute(
        f"CREATE VIEW {table} AS FROM '{tables}/{table}.parquet'"
    )
    assert_same_rows(query(spark, tables).collect(), connection.sql(sql).fetchall())


def test_encoded_document_digests_match_reference_tokenizer(spark, tables, library):
    texts = read_document_texts(tables)
    token_ids = (
        encoding.ids
        for encoding in library.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    )
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(texts[n]))
        for n, ids in zip(texts, token_ids)
    ]
    assert_same_rows(queries.encoded_documents(spark, tables).collect(), expected)


def test_nearest_embeddings_have_exact_scores_and_high_recall(spark, odd_tables):
    rows = queries.nearest_embeddings(spark, odd_tables).collect()
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(0, 400, 20) for rank in range(1, 21)
    ]
    for query_id in range(0, 400, 20):
        scores = np.cumsum(VECTORS.astype(float) * VECTORS[query_id], axis=1)[:, -1]
        actual = [(-row.score, row.vec_id) for row in rows if row.query_id == query_id]
        expected = sorted(
            (-score, n) for n, score in enumerate(scores) if n != query_id
        )
        assert actual == [pair for pair in expected if pair in actual]
        hits += len(set(actual) & set(expected[:20]))
    assert hits >= 0.9 * len(rows)


def test_similar_documents_match_brute_force(spark, odd_tables):
    links = plain.all_links(TEXTS, Similarity())
    degrees = Counter(doc_id for link in links for doc_id in link[:2])
    expected = [
        (n, root, degrees[n])
        for n, root in enumerate(plain.find_connected_components(len(TEXTS), links))
    ]
    assert_same_rows(queries.similar_documents(spark, odd_tables).collect(), expected)


def test_every_edge_case_text_gets_a_toxicity_score(spark, odd_tables):
    rows = sorted(queries.toxicity_scores(spark, odd_tables).collect())
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in range(len(TEXTS))
    ]
    assert all(
        0 < row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        rows[TEXTS.index(None)].score
        == min(row.score for row in rows)
        == pytest.approx(0.007, abs=5e-4)
    )


def test_low_quality_domain_is_blocked_unless_a_rule_overrides(spark, odd_tables):
    def estimate_rates(n_labels: int, parent_rates: dict | None = None) -> dict:
        outcomes = [
            (".".join(urlsplit(url).netloc.split(".")[-n_labels:]), failed)
            for url, _, failed in PAGES
            if url
        ]
        return plain.estimate_posterior_rates(
            outcomes,
            parent_rates and (lambda name: parent_rates[name.partition(".")[2]][0]),
        )

    host_rates = estimate_rates(3, estimate_rates(2, estimate_rates(1)))
    rule_verdicts = {
        "/fr/1": ("com/fr/", "allow"),
        "/es/1": ("example.org/es/", "block"),
    }
    for row, (url, _, failed) in zip(
        sorted(queries.url_verdicts(spark, odd_tables).collect()), PAGES, strict=True
    ):
        _, host, path, *_ = urlsplit(url or "")
        assert row[1:6] == (
            host,
            path,
            *rule_verdicts.get(path, (None, "block" if "spam" in host else "allow")),
            failed,
        )
        assert row[6:] == pytest.approx(host_rates.get(host, (None, None)), abs=1e-7)


def test_quality_verdicts_match_reference_metrics_and_shrinkage(spark, odd_tables):
    metrics = [plain.compute_text_metrics(text or "") for text in TEXTS]
    failures = (m["base_failed"] or 10 * m["n_symbols"] > m["n_words"] for m in metrics)
    host_rates = plain.estimate_posterior_rates(
        [outcome for outcome in zip(SOURCES, failures) if outcome[0]]
    ) | {None: (None, 0)}
    assert [source for source, (_, bound) in host_rates.items() if bound > 0.5] == [
        "farm"
    ]
    rows = sorted(queries.quality_verdicts(spark, odd_tables).collect())
    for row, doc_metrics, source in zip(rows, metrics, SOURCES, strict=True):
        is_kept = not doc_metrics["base_failed"] and source != "farm"
        assert row[1:] == (
            *doc_metrics.values(),
            is_kept,
            source,
            pytest.approx(host_rates[source][0], abs=1e-7),
        )


def test_packed_pieces_preserve_tokens_with_near_optimal_sequence_count(
    spark, odd_tables, library
):
    expected = []
    for n, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "").ids, 0], "<u4")
        spans = pairwise([0, *reversed(range(len(ids), 0, -2048))])
        expected += [
            (n, piece, a, b - a, zlib.crc32(ids[a:b]))
            for piece, (a, b) in enumerate(spans)
        ]
    rows = sorted(queries.packed_pieces(spark, odd_tables).collect())
    assert [row[:5] for row in rows] == expected
    n_sequences = plain.validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert n_sequences <= math.ceil(sum(row.length for row in rows) / 2048) + 1


def test_repeated_bytes_match_brute_force(spark, odd_tables):
    encoded = [(text or "").encode() for text in TEXTS]
    expected = []
    for n, (data, mask) in enumerate(
        zip(encoded, plain.compute_duplicate_masks(encoded, 50))
    ):
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        expected.append(
            (
                n,
                len(data),
                sum(mask),
                len(plain.mask_to_intervals(mask)),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, odd_tables).collect(), expected)


def test_whitening_is_fitted_on_deduplicated_vectors(spark, odd_tables):
    points = np.floor(256 * VECTORS.astype(float)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    _, singular_values, components = np.linalg.svd(
        unique_points - unique_points.mean(axis=0)
    )
    expected = (
        (points - unique_points.mean(axis=0))
        @ components[:4].T
        / singular_values[:4]
        * math.sqrt(300)
    )
    deviations = np.square(300 * points - unique_points.sum(axis=0)).sum(axis=1)

    rows = sorted(queries.whitened_embeddings(spark, odd_tables).collect())
    assert [row[:4] for row in rows] == [
        (n, k, 300, deviations[n]) for n in range(400) for k in (1, 2, 3, 4)
    ]
    actual, explained, errors = np.array([row[4:] for row in rows]).T.reshape(3, 400, 4)
    np.testing.assert_allclose(
        actual, expected * np.sign(actual[0] * expected[0]), atol=1e-9
    )
    np.testing.assert_allclose(
        explained,
        np.tile(singular_values[:4] ** 2 / (singular_values**2).sum(), (400, 1)),
    )
    assert errors.min() == errors.max() < 1e-9


def test_mixed_documents_meet_source_targets(spark, odd_tables):
    sizes = [len(plain.split_words(text)) for text in TEXTS]
    totals = Counter()
    sampled_words = Counter()
    for source, size in zip(SOURCES, sizes):
        totals[source] += size
    targets = plain.reference_targets(
        totals, {"Web": 1, "books": 2, "farm": 3, "wiki": 1, None: 2}, totals.total()
    )

    rows = sorted(queries.mixed_documents(spark, odd_tables).collect())
    for row, source, size in zip(rows, SOURCES, sizes, strict=True):
        assert (
            row[1:4] == (size, totals[source], pytest.approx(targets[source]))
            and row.taken <= 3 * size
        )
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, large_data_dir):
    scores_df = queries.toxicity_scores(spark, large_data_dir)
    rows = scores_df.join(
        queries.read_table(spark, large_data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    positive_rates = [
        np.mean([row.predicted for row in rows if row.held_out and row.toxic == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_pipeline_applies_every_stage(spark, data_dir, texts, library, tmp_path):
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {df.schema for df in stage_dfs} == {
        queries.read_table(spark, data_dir, "documents").schema
    }

    *filtered, trimmed = map(by_id, stage_dfs)
    for before, after in pairwise([texts, *filtered]):
        assert (
            0.8 * len(before) < len(after) < len(before)
            and after.keys() <= before.keys()
        )
    deduplicated = filtered[-1]
    assert (
        len({row["text"] for row in deduplicated.values()})
        == len(deduplicated)
        == len(trimmed)
    )
    assert sum(row["n_chars"] for row in trimmed.values()) < sum(
        row["n_chars"] for row in deduplicated.values()
    )
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed.values())

    packed = np.frombuffer(b"".join(row.ids for row in sorted(pieces)), "<u4")
    assert packed.tolist() == [
        token
        for n in sorted(trimmed)
        for token in (*library.encode(trimmed[n]["text"]).ids, 0)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    prose = " ".join(f"word{number}" for number in range(30_000))
    input_texts = [prose, prose, prose, *EDGE_CASE_TEXTS]
    extra_columns = {
        column: ["mine"] * len(input_texts)
        for column in ("row", "score", "kept_text", "n_words", "length", "a.b")
    }
    docs = documents(
        spark,
        input_texts,
        [-1, -1, None, *range(-len(input_texts), -3)],
        **extra_columns,
    )
    docs = docs.selectExpr(
        "*", "string(null) AS lang", "string(null) AS source", "bigint(null) AS n_chars"
    )

    result_df = stage(spark, docs, data_dir)
    rows = result_df.collect()
    if name == "best_fit_packing":
        assert sum(row.piece == 0 for row in rows) == len(input_texts)
    else:
        assert result_df.dtypes == docs.dtypes and all(
            row[column] == "mine" for row in rows for column in extra_columns
        )
        expected = [prose] * 3 if name == "quality_rules" else input_texts
        assert_same_rows([(row.text,) for row in rows], [(text,) for text in expected])
    assert stage(spark, docs.limit(0), data_dir).collect() == []
