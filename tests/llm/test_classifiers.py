"""Toxicity and quality: their inference against enumeration, and their accuracy on held-out labels."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tagrhythm.llm import deobfuscation, queries
from tagrhythm.llm.crf import LinearChainCRF
from tagrhythm.llm.quality import fit_quality
from tagrhythm.llm.toxicity import fit_toxicity
from tagrhythm.llm.words import Characters
from tests.compare import assert_same_table
from tests.llm.samples import (
    documents,
    collect_in_input_order,
    labels,
    make_edge_case_documents,
)

# Made-up sentences. The insults, and their deliberately corrupted spellings below, are only test input.
NEUTRAL_WORDS = "the little house will stand well in all weather and people tell good stories about it".split()
INSULTS = ("idiot", "stupid", "loser")


def sentence(seed: int, n_words: int = 25) -> str:
    return (
        " ".join(
            np.random.default_rng(seed).choice(NEUTRAL_WORDS, n_words)
        ).capitalize()
        + "."
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, f"{sentence(n)} {INSULTS[n % 3] * (n % 4 == 0)} {sentence(n + 500)}")
        for n in range(240)
    ]
    marks = [
        *((n, int(n % 4 == 0)) for n in range(240)),
        (0, 1),
        (3, None),
        (None, 1),
        (9_999, 1),
    ]
    unlabelled = [(1, None), (None, ""), (None, "a house, " * 100)]
    return fit_toxicity(documents(spark, [*rows, *unlabelled]), labels(spark, marks))


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("the 1d10t will", "the idiot will"),
        ("the $tup!d house", "the stupid house"),
        ("all i d i o t. Good", "all idiot. Good"),
        ("it.\nl o s e r", "it.\nloser"),
        ("s.t.u.p.i.d people", "stupid people"),
        ("looooser and l0000s3r", "loser and loser"),
        ("stuupid, goooood", "stupid, good"),
        (
            "People tell  good stories, well! 2000 漢字\n",
            "People tell  good stories, well! 2000 漢字\n",
        ),
        ("the id iot and the st up id l0 s3r", "the idiot and the stupid loser"),
        ("a l o s e r", "a loser"),
        ("", ""),
    ],
)
def test_spellings_are_restored(toxicity, written, restored):
    assert toxicity.deobfuscator.restore(
        pa.array([written, "it", written])
    ).to_pylist() == [restored, "it", restored]


@pytest.mark.parametrize("segment", ["1d!0tt", "we11-a", "g 0 o d", "$$t|", "id i0t"])
def test_viterbi_takes_the_cheapest_path(toxicity, segment):
    costs, readings, symbols = deobfuscation._build_lattice(Characters([segment]))
    totals = {}
    for path in itertools.product(*(np.flatnonzero(np.isfinite(row)) for row in costs)):
        steps = [step for step in enumerate(path) if readings[step] >= 0]
        total = costs[range(len(path)), path].sum()
        state = 0
        for symbol in (symbols[step] for step in steps):
            total += (
                toxicity.deobfuscator.costs[state, symbol] if state or symbol else 0
            )
            state = (state * 32 + symbol) % 32**3 if symbol else 0
        text = "".join(chr(readings[step]) for step in steps)[:-1]
        totals[text] = min(total, totals.get(text, np.inf))
    assert totals[
        toxicity.deobfuscator.decode(["a", segment, "abcdefghij"])[1]
    ] == pytest.approx(min(totals.values()))


@pytest.mark.parametrize(
    ("written", "restored"),
    [("1d10t", "idiot"), ("s.t.u.p.i.d", "stupid"), ("looooser", "loser")],
)
def test_a_disguise_is_undone_at_every_offset_of_a_stretch_without_spaces(
    toxicity, written, restored
):
    leads = [("house," * 60)[360 - offset :] for offset in range(301)]
    texts = [f"{lead}{written},{'house,' * 30}" for lead in leads]
    in_parts = toxicity.deobfuscator.restore(pa.array(texts)).to_pylist()
    assert in_parts == toxicity.deobfuscator.decode(texts) and all(
        f"{restored}," in text for text in in_parts
    )


def test_disguised_insults_score_like_plain_ones(spark, toxicity):
    disguised = ["idiot", "1d10t", "s t u p i d", "l.o.s.e.r", "STUUUPID"]
    rows = [
        *enumerate(
            f"{sentence(7)} {word} {sentence(8)}" for word in [*disguised, "house"]
        ),
        *make_edge_case_documents()[:5],
    ]
    scores = [
        row["toxicity"]
        for row in collect_in_input_order(toxicity.score(documents(spark, rows)), rows)
    ]
    assert min(scores[:5]) > 0.5 and max(scores[5:]) < 0.1


def test_marginals_are_those_of_enumerating_all_labellings():
    draw = np.random.default_rng(0)
    model = LinearChainCRF(draw.normal(size=3), draw.normal(size=(2, 2)))
    features = draw.normal(size=(9, 3))
    bounds, expected = np.array([0, 1, 1, 6, 9]), []
    for start, end in itertools.pairwise(np.unique(bounds)):
        paths = np.array(list(itertools.product((0, 1), repeat=end - start)))
        changes = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        weights = np.exp(paths @ features[start:end] @ model.weights + changes)
        expected += list(weights @ paths / weights.sum())
    assert model.marginals(features, bounds) == pytest.approx(expected)


def test_a_chain_model_learns_from_neighbours():
    draw = np.random.default_rng(1)
    truth = np.repeat(draw.integers(0, 2, 200), 10)
    features = (2 * truth - 1 + 1.5 * draw.normal(size=2_000))[:, None]
    bounds = np.arange(0, 2_001, 100)
    model = LinearChainCRF.fit(features[:1_000], truth[:1_000], bounds[:11])
    accuracy = (
        (model.marginals(features[1_000:], bounds[:11]) > 0.5) == truth[1_000:]
    ).mean()
    assert accuracy > ((features[1_000:, 0] > 0) == truth[1_000:]).mean() + 0.1


def test_quality_is_the_mean_of_line_marginals_by_length(spark):
    def junk(seed: int) -> str:
        return "!! ".join(sentence(seed).upper().split())

    rows = [
        (
            n,
            "\n".join(
                (sentence if n % 3 else junk)(9 * n + i) for i in range(1 + n % 2)
            ),
        )
        for n in range(200)
    ]
    model = fit_quality(
        documents(spark, rows), labels(spark, [(n, int(n % 3 > 0)) for n in range(200)])
    )
    lines = [*map(sentence, range(3_000, 3_006)), *map(junk, range(3))]
    rows = [
        (0, "\n\n".join(lines)),
        (1, " ".join(lines[:6])),
        *make_edge_case_documents(),
    ]
    mixed, unwrapped, *odd = collect_in_input_order(
        model.score(documents(spark, rows)), rows
    )
    assert min(mixed["line_quality"][:5]) > 0.9 and max(mixed["line_quality"][7:]) < 0.1
    assert mixed["quality"] == pytest.approx(
        np.average(mixed["line_quality"], weights=list(map(len, lines)))
    )
    assert [row["quality"] for row in odd[:3]] == [0, 0, 0] and unwrapped[
        "quality"
    ] > 0.9


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, "toxicity"), (fit_quality, "quality")]
)
def test_odd_rows_and_empty_tables(spark, fit, score):
    rows = make_edge_case_documents()
    model = fit(
        documents(spark, rows),
        labels(spark, [(doc_id, n % 2) for n, (doc_id, _) in enumerate(rows)]),
    )
    scored = model.score(documents(spark, rows).withColumn(score, lit("replaced")))
    assert all(0 <= row[score] <= 1 for row in collect_in_input_order(scored, rows))
    untrained = fit(documents(spark, []), labels(spark, []))
    assert untrained.score(documents(spark, [])).collect() == []
    assert untrained.score(documents(spark, [(1, "some text")])).first()[
        score
    ] == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [("toxicity_scores", "toxic", 0.8), ("quality_scores", "quality", 0.97)],
)
def test_held_out_labels_are_predicted(spark, data_dir, query, label, least_f1):
    scored = getattr(queries, query)(spark, data_dir).join(
        queries.read_labels(spark, data_dir, label), "doc_id"
    )
    predicted, truth = np.array(
        scored.where("held_out").select("predicted", "label").collect()
    ).T
    assert 2 * (predicted & truth).sum() / (predicted.sum() + truth.sum()) >= least_f1


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [("toxicity_scores", 4, 2), ("quality_scores", 5, 0), ("document_languages", 3, 1)],
)
def test_sources_and_held_out_labels_change_no_score(
    spark, tiny_data_dir, tmp_path, query, n_folds, fold
):
    for name in ("documents", "labels"):
        table = pq.read_table(f"{tiny_data_dir}/{name}.parquet")
        rows = [row | {"source": "other"} for row in table.to_pylist()]
        for row in (
            row
            for row in rows
            if zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold
        ):
            row.update(
                lang="other",
                quality=int(not row.get("quality")),
                toxic=int(not row.get("toxic")),
            )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), tmp_path / f"{name}.parquet"
        )
    assert_same_table(
        *(
            getattr(queries, query)(spark, str(folder)).toArrow()
            for folder in (tiny_data_dir, tmp_path)
        )
    )
