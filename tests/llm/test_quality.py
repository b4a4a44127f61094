import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from farelake.llm import quality
from farelake.llm.mcd import RobustScatter
from farelake.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "#😀\t", "\n", "\xa0", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        prose(1, 50_000) + "\n" + prose(1, 20_000),
        "x " * 20_000,
    ]
    stats_df = quality.add_text_statistics(documents(spark, enumerate(texts)))
    actual = stats_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        actual, [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    )


def test_mahalanobis_distances_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    inliers_by_scope = {
        "up": rng.multivariate_normal([0, 0], [[1, 0.95], [0.95, 1]], 2000)
    }
    inliers_by_scope["down"] = inliers_by_scope["up"] * [1, -1] + [50, 0]
    outliers = rng.normal([2, -2], 0.5, (1000, 2))
    outliers = outliers[outliers @ [1, -1] > 2.5]
    records = [
        (scope, *point)
        for scope, points in [*inliers_by_scope.items(), ("up", outliers)]
        for point in points.tolist()
    ]
    points = literal_table(spark, records, "scope string, x0 double, x1 double")
    scatter = RobustScatter([1e-3, 1e-3])
    distances_df = scatter.with_distance(
        points.join(scatter.fit(points, inlier_distance=6), "scope")
    )
    for scope, inliers in inliers_by_scope.items():
        actual = np.array(
            rows(
                distances_df.filter(distances_df.scope == scope), "x0", "x1", "distance"
            )
        )
        centered = actual[:, :2] - inliers.mean(axis=0)
        expected_distances = np.sqrt(
            (centered @ np.linalg.inv(np.cov(inliers.T)) * centered).sum(axis=1)
        )
        assert actual[:, 2] == pytest.approx(expected_distances, rel=0.05, abs=0.05)


def test_drops_only_low_quality_documents_relative_to_their_group(spark, assert_native):
    def make_numeric_text(seed):
        return " ".join(str(number) for number in Random(seed).sample(range(10**5), 80))

    # Synthetic low-quality text: all caps, navigation menus, symbols, numbers and repetition.
    low_quality_texts = [
        prose(1, 80).upper(),
        prose(2, 80).replace(" ", " | "),
        prose(3, 80).replace(" ", "### "),
        make_numeric_text(4),
    ]
    low_quality_texts += [None, "", "Too short.", "The same five words again. " * 9]
    clean = [(seed, prose(seed, 20 + seed), "en", "web") for seed in range(150)]
    clean += [(200 + seed, make_numeric_text(seed), None, None) for seed in range(60)]
    clean += [
        (None, prose(-1, 30_000), "en", "web"),
        clean[0],
        (300, prose(-2, 50), "en", "rare"),
    ]
    clean.append((302, prose(-3, 80), "too few", "web"))
    low_quality = [
        (400, text, "en", source)
        for text in low_quality_texts
        for source in ("web", "rare")
    ]
    low_quality.append((301, low_quality_texts[0], "too few", "web"))
    extra_columns = ("row", "group", "words", "x0", "kept", "n_words", "distance")
    df = with_extra_columns(
        literal_table(spark, clean + low_quality, DOCUMENT_SCHEMA), *extra_columns
    )
    filtered_df = quality.drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), clean)
    assert_extra_columns_preserved(filtered_df, *extra_columns)
    assert_native(filtered_df)


@pytest.mark.parametrize("n_english", [10, 60])
def test_rare_languages_fall_back_to_global_statistics_even_in_small_corpus(
    spark, n_english
):
    languages = ["en"] * n_english + ["de", "de", None]
    clean = [
        (seed, prose(seed, 80), lang, "web") for seed, lang in enumerate(languages)
    ]
    # Synthetic navigation menus; one is the only document in its language.
    menus = [
        (-1, prose(-1, 80).replace(" ", " | "), lang, "web")
        for lang in ("de", "fr", None)
    ]
    scored_df = quality.evaluate_quality(
        quality.add_text_statistics(
            literal_table(spark, clean + menus, DOCUMENT_SCHEMA)
        )
    )
    actual = scored_df.select("doc_id", scored_df.distance.isNotNull(), "kept")
    assert_same_rows(
        actual, [(doc_id, True, doc_id >= 0) for doc_id, *_ in clean + menus]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(quality.drop_low_quality(literal_table(spark, [], DOCUMENT_SCHEMA))) == []
    )
