import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import wraps

import corpus_pipeline
from quotemill.functions.sql import create_small_dataframe
from quotemill.llm import queries
from quotemill.workspace import store
from tests.llm import corpus
from tests.llm.corpus import mutate_text, generate_prose

CORPUS_QUERIES = [
    function
    for function in vars(queries).values()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters) == ["spark", "folder"]
]
BENCHMARK_ITEM = generate_prose(999, 30)


def write_tables(spark, folder, docs, pages=(), items=(), labels=()):
    tables = {
        "documents": (docs, corpus.SCHEMA),
        "pages": (pages, "page_id long, url string, html string"),
        "benchmark": (items, "item_id long, text string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        corpus.with_conflicting_columns(
            create_small_dataframe(spark, rows, schema)
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_queries(spark, folder, query_fns):
    """Return each query's rows by function name. Queries run concurrently, as none saturates the machine alone."""
    with ThreadPoolExecutor(4) as pool:
        return dict(
            pool.map(
                lambda query_fn: (query_fn.__name__, query_fn(spark, folder).collect()),
                query_fns,
            )
        )


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, generate_prose(n, 200), "en", "hot" if n < 80 else f"small{n % 2}")
        for n in range(120)
    ]
    # Texts that should be dropped: too short, all caps, exact duplicate, near-duplicate and benchmark-contaminated.
    bad_texts = [
        None,
        generate_prose(500, 200).upper(),
        clean_rows[3][1],
        mutate_text(clean_rows[4][1], 0, 2),
        f"{generate_prose(501, 200)} {BENCHMARK_ITEM}",
    ]
    rows = [
        *clean_rows,
        clean_rows[5],
        *((200 + n, text, "en", "hot") for n, text in enumerate(bad_texts)),
    ]
    folder = write_tables(spark, tmp_path, rows, items=[(1, BENCHMARK_ITEM)])
    docs_df = queries.read_table(spark, folder, "documents")
    results = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = store(stage(spark, docs_df, folder), f"{folder}/{name}")
        results[name] = docs_df.collect()
    ids_by_stage = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert ids_by_stage["quality"] == sorted([*range(120), 5, 202, 203, 204])
    assert ids_by_stage["near_duplicates"] == [*range(120), 204]
    assert ids_by_stage["decontamination"] == list(range(120))
    assert Counter(row.source for row in results["mixing"]) == {
        "hot": 64,
        "small0": 20,
        "small1": 20,
    }
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert Counter(row.shard for row in results["sharding"]) == dict.fromkeys(
        range(8), 13
    )
    files = sorted(tmp_path.glob("mixing/*.parquet"))
    mixed_ids = [
        row["doc_id"] for file in files for row in corpus.stored(file.parent, file.stem)
    ]
    first_shard = sorted(
        (row.slot, mixed_ids.index(row.doc_id))
        for row in results["sharding"]
        if row.shard == 0
    )
    assert first_shard == sorted(first_shard, key=lambda pair: pair[1])
    assert Counter(corpus_pipeline.run(spark, folder).collect()) == Counter(
        results["sharding"]
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    results = run_queries(
        spark, write_tables(spark, tmp_path, []), [corpus_pipeline.run, *CORPUS_QUERIES]
    )
    assert len(results) == 11 and results == dict.fromkeys(results, [])


def test_queries_and_stages_handle_duplicate_all_null_rows(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path, *([(None,) * num_columns] * 2 for num_columns in (4, 3, 2, 3))
    )
    docs_df = queries.read_table(spark, folder, "documents")

    def wrap_as_query(stage):
        return wraps(stage)(lambda spark, folder: stage(spark, docs_df, folder))

    results = run_queries(
        spark,
        folder,
        [
            *CORPUS_QUERIES,
            *(wrap_as_query(stage) for _, stage in corpus_pipeline.STAGES),
        ],
    )
    expected_overrides = {
        "jaccard_classes": [None],
        "repeated_passages": [None],
        "near_duplicates": [None],
        "quality": [],
    }
    assert {
        name: [row[0] for row in rows] for name, rows in results.items()
    } == dict.fromkeys(results, [None] * 2) | expected_overrides
