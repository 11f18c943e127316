import random
from itertools import product

import pytest

from placewise.llm.cues import CueClassifier
from placewise.llm.deobfuscation import NUM_SYMBOLS, _candidate_decodings
from placewise.llm.toxicity import (
    _sample_training_data,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.building import documents, preserves_conflicting_columns, table

# All texts in these tests, including the obfuscated insults, are synthetic.
NEUTRAL_WORDS = """a about after all and are at book class coffee day dinner door for friend garden good have here house idea
in is it letter little more morning not of on people read room school see stop street study the this to tree walk was
water we well what will with world you""".split()
INSULTS = ("idiot", "moron", "stupid", "worthless")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def sentence(seed, *insults, length=40):
    rng = random.Random(seed)
    words = [*rng.choices(NEUTRAL_WORDS, k=length), *insults]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, sentence(n, INSULTS[n % 4]) if n < 60 else sentence(n)) for n in range(300)
    ]
    labels = [(n, int(n < 60)) for n in range(302)]
    docs = documents(
        spark, [*rows, (300, None), (301, ""), (None, "unnamed"), (302, "unlabelled")]
    )
    return fit_toxicity_model(
        docs,
        table(
            spark, [*labels, (0, 1), (302, None), (None, 1), (999, 1)], LABELS_SCHEMA
        ),
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t!", "you idiot"),
        ("what m o r o n is this", "what moron is this"),
        ("you are a m o r o n", "you are a moron"),
        ("ｉｄｉｏｔ", "idiot"),
        ("m\N{CYRILLIC SMALL LETTER O}r\N{GREEK SMALL LETTER OMICRON}n", "moron"),
        ("хорошо, друг", "хорошо друг"),
        ("s.t.u.p.i.d", "stupid"),
        ("stuuuuupid", "stupid"),
        ("iiddiioott", "idiot"),
        ("stuupid", "stupid"),
        ("w0rthle$$", "worthless"),
        ("$ - 7 - u - p - ! - d", "stupid"),
        ("m*ron", "moron"),
        ("id\N{ZERO WIDTH SPACE}iot", "idiot"),
        (
            "good coffee, well-read people! Room 101",
            "good coffee well read people room",
        ),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert model.deobfuscator.restore([written])[0].split() == meant.split()
    assert (model.scores([written])[0] >= 0.5) == any(
        insult in meant for insult in INSULTS
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    clean = sentence(1_000, length=100_000)
    rows = [
        (1, clean),
        (2, f"{clean} m0r0n"),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "\0 4 2 ***"),
    ]

    non_toxic_rows = drop_toxic(documents(spark, rows), model).collect()
    scores = [
        row.score for row in score_toxicity(documents(spark, rows), model).collect()
    ]

    assert [(row.doc_id, row.text) for row in non_toxic_rows] == [
        rows[0],
        *rows[2:],
    ] and preserves_conflicting_columns(non_toxic_rows)
    assert (
        scores[0] < 0.1
        and 0.9 < scores[1] <= 1
        and scores[2:] == pytest.approx([model.classifier.base_rate] * 4)
    )


def test_cues_also_seen_in_clean_texts_score_high_only_at_high_density():
    cue_words = ["trashy", "trashed", "trashing", "trashes"]
    toxic = [
        sentence(n, *random.Random(n).sample(cue_words, 3), length=100)
        for n in range(40)
    ]
    clean = [
        sentence(n, *cue_words[n % 20 : n % 20 + 1], length=400)
        for n in range(100, 400)
    ]

    classifier = CueClassifier.fit(toxic, clean, base_rate=0.1)

    assert classifier.score(sentence(0, "trashy", "trashiest", length=60)) > 0.9
    assert classifier.score(sentence(0, "trashy", length=400)) < 0.2
    assert classifier.score(sentence(0, "trashy", "trashed", length=5_000)) < 0.2


def test_non_decisive_cues_affect_score_at_any_text_length():
    cue_words = [f"trash{vowel}{ending}" for vowel in "aeiou" for ending in "dlmnrs"]

    def make_text(seed, length, num_cues):
        return sentence(
            seed,
            *random.Random(seed).choices(cue_words, k=num_cues),
            length=length - num_cues,
        )

    clean = [make_text(n, 400, n % 5 == 0) for n in range(100, 400)]
    classifier = CueClassifier.fit(
        [make_text(n, 300, 5) for n in range(40)], clean, base_rate=0.1
    )
    benign_text = make_text(0, 100_000, 50)

    assert not classifier.decisive
    assert classifier.score(make_text(0, 100_000, 100_000 // 60)) > 0.9
    assert classifier.score(benign_text) < 0.2
    assert classifier.score(f"{make_text(1, 900, 15)} {benign_text}") > 0.9
    assert classifier.score(f"{benign_text} {make_text(1, 900, 15)}") > 0.9


def test_scores_are_zero_without_toxic_training_examples(spark):
    empty_model = fit_toxicity_model(
        documents(spark, [(1, "idiot")]), table(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert (
        empty_model.scores(["idiot", None]) == [0, 0]
        and empty_model.classifier.marks("idiot") == []
    )


def test_fit_learns_all_cues_with_sufficient_evidence():
    insults = random.Random(0).sample(
        ["".join(letters) for letters in product("bcdfgjkmpqvwxyz", repeat=4)], 2_500
    )
    toxic = [
        " ".join(word for n, word in enumerate(insults) if (n + text_index) % 10 == 0)
        for text_index in range(40)
    ]
    classifier = CueClassifier.fit(
        toxic, [sentence(n, length=3) for n in range(1_000)], 0.04
    )
    assert len(classifier.ratios) > 1_000 and all(
        classifier.marks(word) for word in insults
    )


@pytest.mark.parametrize(
    "written",
    ["1d10t", "m o r o n", "stuuupiid", "w*rth|e$$", "1.1.1", "!!d!0tt", "mоrоn"],
)
def test_decode_finds_minimum_cost_lattice_path(model, written):
    def ngram_surprisals(text):
        for word in text.split(" "):
            symbols = [
                0,
                0,
                0,
                *(int(model.deobfuscator.symbols[ord(letter)]) for letter in word),
                0,
            ]
            for ngram in zip(symbols, symbols[1:], symbols[2:], symbols[3:]):
                yield float(
                    model.deobfuscator.surprise.reshape([NUM_SYMBOLS] * 4)[ngram]
                )

    padded, costs = f"\n\n{written}\n\n", {}
    for path in product(
        *(
            _candidate_decodings(padded[i : i + 5], char.isalpha())
            for i, char in enumerate(written)
        )
    ):
        text = "".join(decoding for decoding, _ in path)
        costs.setdefault(text, []).append(
            sum(cost for _, cost in path) + sum(ngram_surprisals(text))
        )
    assert min(costs[model.deobfuscator.decode(written)]) == pytest.approx(
        min(map(min, costs.values()))
    )


def test_existing_score_column_is_overwritten_by_scoring_and_preserved_by_filtering(
    spark, model
):
    docs = documents(spark, [(1, sentence(1))]).selectExpr("*", "'old' AS score")
    assert (
        score_toxicity(docs, model).first().score < 0.5
        and drop_toxic(docs, model).first().score == "old"
    )


def test_training_sample_has_distinct_untruncated_texts_within_character_budget(spark):
    rows = [*((n, f"{n:0100}") for n in range(80)), (80, "long " * 1_000)]
    texts = documents(spark, rows * 2).select("doc_id", "text")
    labels = table(spark, [(n, n % 2) for n, _ in rows], LABELS_SCHEMA)

    sample = _sample_training_data(
        texts, labels, rows_per_class=100, chars_per_class=1_050
    ).collect()

    assert (
        sorted((row.toxic, row.class_rows) for row in sample)
        == [(False, 41)] * 10 + [(True, 40)] * 10
    )
    assert len({(row.doc_id, row.text) for row in sample} & set(rows)) == 20
