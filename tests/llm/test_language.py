"""Tests for the GRU against a reference implementation and language ID on held-out data."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from panelcast.errors import InvalidSettingError
from panelcast.llm import language, queries
from panelcast.llm.byte_gru import N_SYMBOLS, PAD, ByteGru
from panelcast.llm.language import (
    LanguageIdentifier,
    TrainingConfig,
    find_language_spans,
    identify_languages,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, read_rows, with_clashes

SHORT_TRAINING = TrainingConfig(
    max_windows=300, window_bytes=32, n_updates=120, batch_size=16
)
# Two synthetic languages that share an alphabet, so only letter order distinguishes them.
SYLLABLES = {"up": ("abc", "bcd", "cdé"), "down": ("cba", "dcb", "édc")}


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    return " ".join(Random(seed).choices(SYLLABLES[lang], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(lang, n, 60), lang)
        for n, lang in enumerate(["up"] * 95 + ["down"] * 20)
    ]
    rows += [
        (None, "up"),
        ("", "up"),
        ("1 2 3", "digits"),
        (generate_language_text("up", 0, 9), None),
    ]
    return spark.createDataFrame(rows, "text STRING, lang STRING")


@pytest.fixture(scope="module")
def identifier(labelled) -> LanguageIdentifier:
    return LanguageIdentifier.fit(with_clashes(labelled), SHORT_TRAINING)


@pytest.fixture
def network() -> ByteGru:
    return ByteGru(
        *(x.astype(float) for x in ByteGru.untrained(3, 4, np.random.default_rng(1)))
    )


WINDOWS = np.array([[5, 0, 255, 5, 9], [9, 7, PAD, PAD, PAD], [5, PAD, PAD, PAD, PAD]])


def reference_probabilities(network: ByteGru, data: list[int]) -> np.ndarray:
    """Compute per-byte probabilities directly from the GRU equations, without padding."""

    def softsign(x):
        return x / (1 + abs(x))

    def iter_logits(direction: int, symbols: list[int]):
        state = np.zeros(3)
        for symbol in symbols:
            input_proj = network.inputs[:, direction * N_SYMBOLS + symbol]
            hidden_proj = state @ network.recurrent[:, direction]
            update, reset = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.readout[direction] @ state

    exp_logits = np.exp(
        np.add([*iter_logits(0, data)], [*iter_logits(1, data[::-1])][::-1])
        + network.bias.T
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_batched_probabilities_match_unpadded_reference(network):
    for window, actual in zip(
        WINDOWS, network.probabilities(WINDOWS).transpose(2, 0, 1)
    ):
        data = window[window != PAD].tolist()
        assert np.allclose(actual[: len(data)], reference_probabilities(network, data))
        assert not actual[len(data) :].any()


def test_gradients_match_finite_differences(network):
    labels = np.array([2, 0, 3])
    rng = np.random.default_rng(2)

    def compute_loss(model: ByteGru) -> float:
        return -np.log(
            model.probabilities(WINDOWS)[:, labels, range(3)][WINDOWS.T != PAD]
        ).mean()

    for name, param, gradient in zip(
        network._fields, network, network.gradients(WINDOWS, labels)
    ):
        for _ in range(5):
            delta = 1e-6 * rng.normal(size=param.shape)
            if name == "inputs":
                delta[:, PAD::N_SYMBOLS] = 0
            loss_plus, loss_minus = (
                compute_loss(network._replace(**{name: param + x}))
                for x in (delta, -delta)
            )
            assert (loss_plus - loss_minus) / 2 == pytest.approx(
                (gradient * delta).sum(), rel=1e-4
            )


def test_predicts_language_of_held_out_sample_documents(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    true_langs = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_labels_edge_case_rows_without_leaking_held_out_labels(spark, tmp_path):
    doc_ids = [None, *range(12), 3]
    is_held_out = [n is not None and zlib.crc32(b"%d" % n) % 4 == 2 for n in doc_ids]
    rows = [
        (n, "abc", "hidden" if held_out else "seen")
        for n, held_out in zip(doc_ids, is_held_out)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(n, held_out, "seen", 1.0) for n, held_out in zip(doc_ids, is_held_out)]
    assert any(is_held_out)
    assert_same_rows(queries.predicted_languages(spark, str(tmp_path)), expected)


def test_prediction_uses_byte_order_and_full_text(spark, identifier):
    mostly_down = f"{generate_language_text('up', 1, 20_000)} {generate_language_text('down', 2, 60_000)}"
    cases = [
        *((generate_language_text(lang, 500, 6), lang) for lang in SYLLABLES),
        (mostly_down, "down"),
        *((text, "und") for text in (None, "", " 12 -- 🙂\n")),
    ]
    docs_df = with_clashes(documents(spark, [text for text, _ in cases]))
    predictions_df = identify_languages(docs_df.union(docs_df), identifier)
    assert set(predictions_df.columns) == {*docs_df.columns, "lang_scores"}
    rows = predictions_df.orderBy("doc_id").collect()[::2]
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert rows[2].lang_scores == pytest.approx({"down": 0.75, "up": 0.25}, abs=0.02)
    assert [row.score for row in rows[2:]] == [rows[2].lang_scores["down"], 0, 0, 0]


def test_spans_split_mixed_text_at_language_boundary(spark, identifier):
    first = generate_language_text("up", 3, 40)
    second = generate_language_text("down", 4, 40)
    docs_df = with_clashes(documents(spark, [None, f"{first} {second}", "", "42"]))
    rows = find_language_spans(docs_df, identifier).orderBy("doc_id").collect()
    labels = [
        [span.lang for span in row.lang_spans for _ in range(span.start, span.end)]
        for row in rows
    ]
    expected = ["up"] * len(first.encode()) + ["down"] * (len(second.encode()) + 1)
    assert np.mean(np.equal(labels.pop(1), expected)) > 0.9
    assert labels == [[], [], ["und", "und"]]


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(
    labelled, identifier
):
    langs = language._sample_windows(labelled, SHORT_TRAINING)["lang"].to_pylist()
    assert 230 < len(langs) <= 300 and 0.4 < langs.count("down") / len(langs) < 0.6
    refitted = LanguageIdentifier.fit(labelled.repartition(5), SHORT_TRAINING)
    assert refitted.languages == ("down", "up")
    assert all(map(np.array_equal, refitted.network, identifier.network))


def test_default_network_scales_to_many_languages_with_shared_alphabet(spark):
    # Each synthetic language has its own 40 syllables, all drawn from the same alphabet.
    rng, rows = Random(0), []
    for lang in "abcdefghijklmnop":
        onsets = (
            "".join(rng.choices("bcdfghklmnprstvz", k=1 + n % 2)) for n in range(40)
        )
        syllables = [onset + rng.choice("aeiou") for onset in onsets]
        words = ["".join(rng.choices(syllables, k=1 + n % 3)) for n in range(500)]
        rows += [(" ".join(rng.choices(words, k=40)), lang, n < 20) for n in range(200)]
    docs_df = spark.createDataFrame(rows, "text STRING, lang STRING, held_out BOOLEAN")
    model = LanguageIdentifier.fit(docs_df.filter("NOT held_out"))
    predictions_df = identify_languages(docs_df.filter("held_out"), model)
    assert predictions_df.filter("lang_pred = lang").count() >= 0.95 * 16 * 20
    assert [TrainingConfig().effort(n) for n in (1, 4, 16)] == [
        (8, 300),
        (8, 300),
        (16, 600),
    ]
    assert TrainingConfig(n_units=5, n_updates=7).effort(100) == (5, 7)


def test_ties_resolve_to_first_language(network):
    uniform_model = LanguageIdentifier(
        tuple("abcd"), network._replace(readout=0 * network.readout), 8
    )
    predictions = uniform_model.verdicts(pa.array(["some text"]))
    assert (predictions["lang_pred"].to_pylist(), predictions["score"].tolist()) == (
        ["a"],
        [0.25],
    )


def test_language_is_undetermined_without_training_rows(
    spark, labelled, empty_corpus_dir
):
    assert queries.predicted_languages(spark, empty_corpus_dir).isEmpty()
    predictions_df = identify_languages(
        documents(spark, ["abc"]), LanguageIdentifier.fit(labelled.limit(0))
    )
    assert predictions_df.select("lang_pred", "score", "lang_scores").collect() == [
        ("und", 0, {})
    ]


def test_rejects_too_many_distinct_labels(labelled, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 1)
    with pytest.raises(InvalidSettingError, match="lang has more"):
        LanguageIdentifier.fit(labelled)


def test_save_load_round_trip_preserves_predictions(spark, identifier, tmp_path):
    docs_df = documents(
        spark,
        [
            generate_language_text("up", 500, 30),
            generate_language_text("down", 501, 30),
            None,
        ],
    )
    for index, model in enumerate((identifier, LanguageIdentifier((), None, 32))):
        model.save(spark, path := str(tmp_path / f"{index}.json"))
        loaded = LanguageIdentifier.load(spark, path)
        before, after = (
            identify_languages(docs_df, x).collect() for x in (model, loaded)
        )
        assert before == after
