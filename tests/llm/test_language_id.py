"""Test language identification on held-out text and edge cases."""

from __future__ import annotations

from pyspark.sql.functions import lit

from opsight.llm.language_id import identify_language, train_classifier
from opsight.llm.queries import language_predictions
from tests.llm.corpora import (
    collect_by_id,
    create_docs_df,
    make_edge_case_rows,
    random_text,
    read_rows,
    get_table_folder,
    with_conflicting_columns,
)

# Synthetic languages. The last two share an alphabet and differ only in letter order.
TEXT_TRANSFORMS = {
    "greek": lambda text: text.translate(str.maketrans("aeioukmnrs", "αειουκμνρσ")),
    "rising": lambda text: " ".join("".join(sorted(word)) for word in text.split()),
    "falling": lambda text: " ".join("".join(sorted(word)) for word in text.split())[
        ::-1
    ],
}


def create_examples_df(spark, counts: dict[str, int]):
    rows = [
        (TEXT_TRANSFORMS[lang](random_text(n, 30)), lang)
        for lang in counts
        for n in range(counts[lang])
    ]
    edge_cases = [(None, "none"), ("123", "digits"), ("text", None), *[rows[0]] * 500]
    return with_conflicting_columns(
        spark.createDataFrame(rows + edge_cases, "text string, lang string")
    )


def test_sampling_preserves_rare_languages(spark):
    train_df = create_examples_df(spark, {"rising": 2000, "falling": 25, "greek": 10})
    classifier = train_classifier(train_df, max_examples=120, landmarks=40)
    rows = [
        *enumerate(
            transform(random_text(-1, 25)) for transform in TEXT_TRANSFORMS.values()
        )
    ]
    predictions = sorted(
        identify_language(create_docs_df(spark, rows), classifier).collect()
    )
    assert classifier.languages == sorted(TEXT_TRANSFORMS)
    assert [row.lang_pred for row in predictions] == list(TEXT_TRANSFORMS)


def test_handles_edge_cases_and_conflicting_columns(spark):
    classifier = train_classifier(create_examples_df(spark, {"greek": 1}))
    docs = with_conflicting_columns(
        create_docs_df(spark, [*make_edge_case_rows(), (8, "12 ½ ?! 🙂")])
    )
    for row in identify_language(docs, classifier).collect():
        has_letter = row.text is not None and row.doc_id not in (2, 3, 8)
        assert row.lang_pred == ("greek" if has_letter else "und")
        assert 0 <= row.score <= has_letter
    assert identify_language(create_docs_df(spark, []), classifier).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    classifier = train_classifier(
        create_docs_df(spark, []).withColumn("lang", lit("en"))
    )
    (row,) = identify_language(
        create_docs_df(spark, [(1, "text")]), classifier
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy(spark):
    predictions = collect_by_id(language_predictions(spark, get_table_folder()))
    held_out = [
        row for row in read_rows("documents") if predictions[row["doc_id"]].held_out
    ]
    correct = [
        row for row in held_out if predictions[row["doc_id"]].lang_pred == row["lang"]
    ]
    assert len(correct) / len(held_out) >= 0.97
