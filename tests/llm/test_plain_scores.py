"""The classifiers' scores against versions in plain Python, which go word by word and try every labelling."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tagrhythm.llm.crf import LinearChainCRF
from tagrhythm.llm.quality import QualityModel
from tagrhythm.llm.toxicity import fit_toxicity
from tests.llm.samples import documents, collect_in_input_order, labels, generate_text


def character_kind(character):
    kinds = [
        character.isspace(),
        character.islower(),
        character.isupper(),
        character.isdigit(),
    ]
    return [*kinds, character in ".?", character in ",;:'\"-()", True].index(True)


def reference_line_features(lines):
    all_words = " ".join(lines).lower().split()
    seen = set()
    place = 0
    for line in lines:
        words, kinds, repeats = (
            line.lower().split(),
            list(map(character_kind, line)),
            np.zeros(3),
        )
        for n, word in enumerate(words):
            trigram = tuple(all_words[place + n : place + n + 3])
            repeats += [
                n > 0 and word == words[n - 1],
                word in words[n - n % 32 : n],
                trigram in seen,
            ]
            seen.add(trigram)
        place += len(words)
        shares = [math.sqrt(kinds.count(kind) / len(line)) for kind in range(7)]
        sizes = map(
            math.log,
            [min(len(words), 32), len(line) / len(words), max(map(len, words))],
        )
        yield [
            *shares,
            *repeats / len(words),
            *sizes,
            line[0].isupper(),
            line[-1] in ".?",
            1,
        ]


def reference_quality_score(model, text):
    lines = [line.strip() for line in (text or "").split("\n") if line.strip()]
    if not lines:
        return 0
    rows = np.pad(
        (np.array(list(reference_line_features(lines))) - model.centre) / model.scale,
        [(1, 1), (0, 0)],
    )
    evidence = [
        rows[[n + 1, n, n + 2]].ravel() @ model.chain.weights for n in range(len(lines))
    ]
    paths = list(itertools.product((0, 1), repeat=len(lines)))
    changes = [
        sum(model.chain.transitions[pair] for pair in itertools.pairwise(path))
        for path in paths
    ]
    good_shares = np.average(paths, axis=1, weights=list(map(len, lines)))
    return np.average(good_shares, weights=np.exp(np.dot(paths, evidence) + changes))


def test_quality_is_the_expected_share_of_good_text_over_all_labellings(spark):
    draw = np.random.default_rng(0)
    chain = LinearChainCRF(draw.normal(size=48) / 5, draw.normal(size=(2, 2)))
    model = QualityModel(draw.random(16), 1 + draw.random(16), chain)
    # Made-up lines of prose and of junk.
    lines = [
        "The pump runs, it seems.",
        "  BUY buy now!!! 24/7 ",
        "",
        "x",
        "Él (no) está?",
        f"{generate_text(1, 20)} " * 4,
    ]
    rows = [
        *enumerate(
            [
                None,
                " \n",
                *("\n".join(draw.choice(lines, 1 + n % 7)) for n in range(40)),
            ]
        )
    ]
    found = [
        row["quality"]
        for row in collect_in_input_order(model.score(documents(spark, rows)), rows)
    ]
    assert found == pytest.approx(
        [reference_quality_score(model, text) for _, text in rows], abs=1e-5
    )


def word_features(text):
    """How many different words have each beginning or are each whole word, and the log of the text's size."""
    words = re.findall(r"[^\W_]+", text.lower())
    stems = [
        word[:length]
        for word in set(words)
        for length in range(3, min(len(word), 8) + 1)
    ]
    return Counter([*stems, *(f"<{word}>" for word in set(words))]), math.log1p(
        len(words)
    )


def reference_toxicity_scores(texts, marks):
    """Fit to the first texts by projected gradient steps on a dense matrix, and score all."""
    features, sizes = zip(*map(word_features, texts))
    toxic = [n for n, mark in enumerate(marks) if mark]
    in_all = sum(features[: len(marks)], Counter())
    in_toxic = sum((features[n] for n in toxic), Counter())
    usual_share = (sum(len(texts[n]) for n in toxic) + 1) / (
        sum(map(len, texts[: len(marks)])) + 2
    )
    markers = [
        one
        for one, n in in_all.items()
        if n > 1 and in_toxic[one] / n > math.sqrt(usual_share)
    ]
    strengths = [[math.log2(1 + own[marker]) for marker in markers] for own in features]
    matrix = np.column_stack([strengths, sizes, np.ones(len(texts))])
    learned = matrix[: len(marks)]
    weights = np.zeros(matrix.shape[1])
    step = 4 / np.linalg.norm(learned, 2) ** 2
    for _ in range(30_000):
        penalties = np.append(
            np.ones(len(markers)), 2 * weights[-2:] * [len(marks) / 100 + 1, 0.01]
        )
        weights -= step * (
            (1 / (1 + np.exp(-learned @ weights)) - marks) @ learned + penalties
        )
        weights[:-2] = weights[:-2].clip(0)
    return 1 / (1 + np.exp(-matrix @ weights))


def test_toxicity_is_the_penalised_logistic_fit_to_the_restored_words(spark):
    # Made-up texts. The insults are only test input.
    draw = random.Random(0)
    vocabulary = generate_text(0, 60).split()
    insults = ["idiot", "Idiots", "idiotic", "loser"]
    marks = [int(n % 4 == 0) for n in range(120)]
    texts = [
        " ".join(
            draw.choices(vocabulary, k=draw.randint(2, 30)) + draw.sample(insults, mark)
        )
        for mark in marks
    ]
    rows = [*enumerate([*texts, "idiots and a l0ser", "", None])]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [*enumerate(marks[:90])])
    )
    found = collect_in_input_order(model.score(documents(spark, rows)), rows)
    expected = reference_toxicity_scores(
        [row["restored_text"] for row in found], marks[:90]
    )
    assert [row["toxicity"] for row in found] == pytest.approx(expected, abs=0.01)
