import numpy as np
import pytest

from claimloom.llm import queries
from claimloom.llm.language_id import MAX_LANGUAGES, LanguageIdentifier, estimate_shares
from claimloom.llm.tables import read_table
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows
from tests.support import collect_sorted_rows

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}


def generate_language_text(language, seed, length):
    return generate_text(seed, length, ALPHABETS[language])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_language_text(language, seed, 2000), language)
        for language in ALPHABETS
        for seed in range(5)
    ]
    invalid_rows = [
        (90, "text without a language", None),
        (91, None, "dd"),
        (92, "123", "ee"),
    ]
    return LanguageIdentifier.learn(
        make_documents_df(spark, [*rows, rows[0], *invalid_rows])
    )


def test_em_shares_match_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = rng.dirichlet(np.full(50, 0.5), 2).T
    counts = rng.multinomial(5000, likelihoods @ [0.3, 0.7])
    grid = np.linspace(0.001, 0.999, 999)
    best_share = grid[np.argmax(counts @ np.log(likelihoods @ [grid, 1 - grid]))]
    assert estimate_shares(likelihoods, counts)[0] == pytest.approx(
        best_share, abs=0.005
    )


def test_identifies_languages_and_shares_in_mixed_text(spark, identifier):
    parts = [
        generate_language_text("bb", 11, 600),
        generate_language_text("aa", 12, 300),
        generate_language_text("cc", 13, 50),
    ]
    docs_df = make_documents_df(spark, [parts[0], " ".join(parts), parts[2].upper()])
    monolingual, mixed, uppercase = sorted(identifier.identify(docs_df).collect())
    assert [tuple(entry) for entry in monolingual.languages] == [
        ("bb", 1.0)
    ] and uppercase.lang_pred == "cc"
    assert [entry.lang for entry in mixed.languages] == ["bb", "aa", "cc"]
    sizes = np.array([len(part.encode()) for part in parts])
    assert [entry.share for entry in mixed.languages] == pytest.approx(
        sizes / sizes.sum(), abs=0.03
    )
    assert mixed.score == pytest.approx(mixed.languages[0].share)
    assert len(identifier.mixture(" ".join(parts).encode(), penalty=1e6)[0]) == 1


def test_handles_edge_case_rows(spark, identifier):
    rows = with_edge_case_rows([generate_language_text("aa", 20, 50)])
    predictions = identifier.identify(make_documents_df(spark, rows)).collect()
    assert identifier.languages == tuple(ALPHABETS) and len(predictions) == len(rows)
    undetermined = sorted(
        tuple(row) for row in predictions if row.lang_pred not in ALPHABETS
    )
    assert undetermined == [(doc_id, "und", 0.0, []) for doc_id in (1, 2, 3, 5)]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_ties_are_broken_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(1, "the same words", "yy"), (2, "the same words", "xx")]
    )
    assert (
        collect_sorted_rows(
            LanguageIdentifier.learn(docs_df).identify(docs_df), "lang_pred", "score"
        )
        == [("xx", 0.5)] * 2
    )


def test_handles_empty_tables_and_rejects_too_many_languages(spark, identifier):
    assert identifier.identify(make_documents_df(spark, [])).collect() == []
    empty_identifier = LanguageIdentifier.learn(make_documents_df(spark, []))
    assert collect_sorted_rows(
        empty_identifier.identify(make_documents_df(spark, ["words"]))
    ) == [(0, "und", 0.0, [])]
    with pytest.raises(ValueError, match="at most"):
        LanguageIdentifier.learn(
            make_documents_df(
                spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)]
            )
        )


def test_held_out_accuracy(spark, medium_dir):
    held_out_df = queries.document_languages(spark, medium_dir).filter("held_out")
    pairs = collect_sorted_rows(
        held_out_df.join(read_table(spark, medium_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert len(pairs) > 200 and sum(
        label == prediction for label, prediction in pairs
    ) > 0.98 * len(pairs)
