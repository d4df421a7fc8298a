"""Tests for word statistics, line-level rules and document quality filtering."""

from panelcast.llm import queries
from panelcast.llm.quality import QualityRules, clean_documents, evaluate_quality
from tests.comparing import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, read_document_texts, with_clashes


def test_statistics_match_brute_force(spark, corpus_dir):
    results = queries.quality_verdicts(spark, corpus_dir).toArrow()
    expected = [
        (doc_id, *brute_force.word_statistics(text), *brute_force.quality_verdict(text))
        for doc_id, text in read_document_texts(corpus_dir)
    ]
    assert_same_rows(results.select(range(9)), expected)
    assert not any(row["kept"] and row["base_failed"] for row in results.to_pylist())


def test_line_rules_remove_only_matching_lines(spark):
    valid_lines = [
        generate_text(1, 200),
        "",
        "Of.",
        "A price of $5 & more > less. ok",
        "これは文です。",
    ]
    valid_lines.append(
        f"A long article may speak of a privacy policy. {generate_text(2, 40)}"
    )
    navigation = ["Home | World news | Sport.", "Shop > Shoes > Boots", "» Read more"]
    boilerplate = ["This site uses cookies.", "© 2020 Example. All Rights Reserved."]
    punctuation = [
        "a line that never ends",
        "BUY!! NOW!! CHEAP!!",
        "so### very%%% odd$$$ text.",
    ]
    text = "\n".join(
        [*navigation, *valid_lines[:3], *boilerplate, *valid_lines[3:], *punctuation]
    )
    row = evaluate_quality(documents(spark, [text])).first()
    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 2, 3)
    assert row.n_lost_chars == len(text) - len(row.clean_text)
    assert row.kept


def test_drops_document_only_when_removed_text_exceeds_limit(spark):
    valid_text = generate_text(1, 100)[:599] + "."
    texts = [f"{valid_text}\n{'x' * size}" for size in (199, 200)]
    result_df = evaluate_quality(documents(spark, texts), QualityRules(max_lost=25))
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "kept"), [(0, 0, 1), (1, 0, 0)]
    )


def test_cleaning_preserves_schema_and_recomputes_char_count(spark):
    valid_text = generate_text(1, 80)
    docs_df = with_clashes(
        documents(spark, [f"Sign in\n{valid_text}", valid_text, "too short.", None])
    )
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_same_rows(
        cleaned_df, with_clashes(documents(spark, [valid_text, valid_text]))
    )


def test_output_columns_overwrite_input_columns_with_same_name(spark):
    result_df = evaluate_quality(with_clashes(documents(spark, [generate_text(1, 80)])))
    assert_same_rows(
        result_df.select("n_words", "kept", "`a.b`"), [(80, True, "extra")]
    )


def test_cleaning_plan_has_no_python_udf_or_shuffle_and_evaluates_rules_once(
    spark, chain_dir
):
    plan = physical_plan(
        clean_documents(spark.read.parquet(f"{chain_dir}/documents.parquet"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == 1
