"""Test clause-level toxicity scoring and lexicon training. The abusive sentences are synthetic."""

from __future__ import annotations

import pytest

from opsight.llm.queries import toxicity_scores
from opsight.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from opsight.llm.toxicity_training import learn_lexicon
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    get_table_folder,
    with_conflicting_columns,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE SUCH A LOSER",
    "I am going to hurt you",
    "It is not raining. You are stupid",
    "I do not mind, but you are a moron",
    'He said "hello" and I say you are pathetic',
    'It is a 5" disk. You are an idiot',
    'The sign read "open". You are an "idiot',
    f"{random_text(1, 50_000)} we will kill them",
]
CLEAN_TEXTS = [
    "You are not an idiot.",
    "I don't think you are stupid",
    "I will never hurt you",
    "She said you are an idiot",
    'The note read "Go away. You are a moron."',
    'The note read "You are a moron." It was 5" wide',
    "That was a stupid bug",
    "This command will kill the process",
    "Scunthorpe has skilled foolproof locks",
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_scores_clauses_rather_than_individual_words(spark):
    rows_by_id = collect_by_id(
        score_toxicity(create_docs_df(spark, [*enumerate(TOXIC_TEXTS + CLEAN_TEXTS)]))
    )
    assert sorted(row.text for row in rows_by_id.values() if row.predicted) == sorted(
        TOXIC_TEXTS
    )
    assert [clause for clause, _ in rows_by_id[3].clauses] == ["you are stupid"]


def test_learned_stem_matches_unseen_words_and_respects_negation(spark):
    rows = [
        (n, f"{random_text(n, 30)} {f'blorg{n} zzyx ' * 2 * (n % 5 == 0)}")
        for n in range(300)
    ]
    rows = [(n, text + "zzyx" * (n % 3 == 0)) for n, text in rows]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    lexicon = learn_lexicon(
        create_docs_df(spark, rows + make_edge_case_rows()[:3]),
        create_labels_df(spark, labels),
    )
    texts = ["blorgish blorger", "zzyx zzyx", "it is not blorgish", random_text(5, 30)]
    results = sorted(
        score_toxicity(create_docs_df(spark, [*enumerate(texts)]), lexicon).collect()
    )
    assert [row.predicted for row in results] == [1, 0, 0, 0]


def test_does_not_learn_benign_words_from_duplicated_toxic_text(spark):
    rows = [
        (n, f"{random_text(n, 9)} {'blorg' * (n < 20)} {random_text(-n, 9)}")
        for n in range(300)
    ]
    rows += [
        (n, f"{random_text(n, 9)}. See the quiet meadow over there, blorg")
        for n in range(300, 330)
    ]
    labels = [(n, int("blorg" in text)) for n, text in rows]
    lexicon = learn_lexicon(
        create_docs_df(spark, rows), create_labels_df(spark, labels)
    )
    assert lexicon.insults.keys() - Lexicon().insults.keys() == {"blorg"}


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 0)], [(4, 1), (6, 0)]])
def test_returns_default_lexicon_with_too_few_labels(spark, labels):
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_rows()))
    assert learn_lexicon(docs_df, create_labels_df(spark, labels)) == Lexicon()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*make_edge_case_rows(), (9, TOXIC_TEXTS[0])])
    )
    assert all(0 < row.score < 1 for row in score_toxicity(docs_df).collect())
    assert [row.doc_id for row in docs_df.exceptAll(drop_toxic(docs_df)).collect()] == [
        9
    ]
    assert score_toxicity(create_docs_df(spark, [])).collect() == []


def test_held_out_recall_and_precision(spark):
    rows_by_id = collect_by_id(toxicity_scores(spark, get_table_folder("sf0.1")))
    labelled = [
        (rows_by_id[row["doc_id"]], row["toxic"])
        for row in read_rows("labels", "sf0.1")
    ]
    pairs = [(row.predicted, label) for row, label in labelled if row.held_out]
    true_positives = pairs.count((1, 1))
    false_negatives = pairs.count((0, 1))
    false_positives = pairs.count((1, 0))
    assert true_positives / (true_positives + false_negatives) >= 0.9
    assert true_positives / (true_positives + false_positives) >= 0.95
