import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from claimloom.llm.tokenizer import PieceTokenizer
from claimloom.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    generate_text,
    with_edge_case_rows,
)
from tests.support import make_df, sort_rows, collect_sorted_rows

# Synthetic corpus: clean texts, texts with fake toxic terms, duplicates, a shared passage and benchmark contamination.
CLEAN_TEXTS = [generate_text(seed, 80, vocabulary=300) for seed in range(60)]
TOXIC_TEXTS = [
    f"{generate_text(seed, 40, vocabulary=300)} zork, you utter grue"
    for seed in range(100, 120)
]
PASSAGE = generate_text(200, 55)
QUESTION = generate_text(201, 15)
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[1],
    CLEAN_TEXTS[2].upper(),
    mutate_text(CLEAN_TEXTS[3], 1, 1),
]
SHARED_PASSAGE_TEXTS = [
    f"{generate_text(300, 30)}\n{PASSAGE}",
    f"{PASSAGE} {generate_text(301, 30)}",
    PASSAGE,
]
CONTAMINATED_TEXT = f"{generate_text(400, 30)} {QUESTION}"
ROWS = with_edge_case_rows(
    [
        *CLEAN_TEXTS,
        *TOXIC_TEXTS,
        *DUPLICATE_TEXTS,
        *SHARED_PASSAGE_TEXTS,
        CONTAMINATED_TEXT,
    ]
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_df(spark, ROWS).withColumn(
            "n_chars", length("text")
        ),
        "labels": make_df(
            spark, "doc_id long, toxic int", [(n, int(n >= 60)) for n in range(10, 75)]
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    after_toxicity = [row[:2] for row in ROWS if row[1] not in TOXIC_TEXTS]
    after_doc_dedup = [
        row for row in dict.fromkeys(after_toxicity) if row[0] not in (80, 81, 82)
    ]
    after_passage_dedup = [
        row for row in after_doc_dedup if row[1] not in SHARED_PASSAGE_TEXTS
    ]
    after_passage_dedup += [
        (83, f"{generate_text(300, 30)}\n"),
        (84, generate_text(301, 30)),
    ]
    after_decontamination = [
        row for row in after_passage_dedup if row[1] != CONTAMINATED_TEXT
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [after_toxicity, after_doc_dedup, after_passage_dedup, after_decontamination],
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df, "doc_id", "text") == sort_rows(expected)
    assert docs_df.filter("n_chars != length(text) OR score != 'clash'").isEmpty()


def test_pipeline_outputs_token_ids_for_retained_documents(spark, corpus_dir):
    texts_by_id = dict(
        collect_sorted_rows(
            PieceTokenizer.from_file().decode(corpus_pipeline.run(spark, corpus_dir))
        )
    )
    assert set(texts_by_id) == {*range(60), 83, 84, *range(87, 95), None}
    assert [texts_by_id[doc_id] for doc_id in range(60)] == CLEAN_TEXTS


def test_deduplicates_skewed_doc_id_to_one_row(spark, corpus_dir):
    unique_rows = [(2, CLEAN_TEXTS[2]), (None, CLEAN_TEXTS[3]), (None, CLEAN_TEXTS[4])]
    docs_df = make_documents_df(
        spark,
        [
            *[(1, CLEAN_TEXTS[0]), (1, CLEAN_TEXTS[1])] * 200,
            (3, None),
            (3, None),
            *unique_rows,
        ],
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, corpus_dir)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(1, min(CLEAN_TEXTS[:2])), (3, None), *unique_rows]
    )


def test_preserves_arbitrarily_named_columns_without_broadcast(
    spark, corpus_dir, without_broadcasts
):
    column_names = ["_salt", "_salts", "_key_hash", "meta.url", "back`tick"]
    docs_df = make_documents_df(
        spark, [CLEAN_TEXTS[0], CONTAMINATED_TEXT, PASSAGE, PASSAGE]
    ).withColumns({name: lit(name) for name in column_names})
    deduplicated_df = materialize(
        corpus_pipeline.cut_repeats(spark, docs_df, corpus_dir)
    )
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, deduplicated_df, corpus_dir
    )
    assert decontaminated_df.columns == docs_df.columns
    assert decontaminated_df.collect() == docs_df.filter("doc_id = 0").collect()


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), corpus_dir).collect() == []
