"""Toxicity: misspellings, quotation and learning. The insults are made up for the test."""

import random

import pytest

from tests.llm.support import random_words
from webgloss.llm import toxicity
from webgloss.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance
from webgloss.llm.term_contexts import ADDRESSED, QUOTED, REPORTED, TermFinder

LABELS_SCHEMA = "doc_id bigint, label int"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_states", [30, 100_000])
def test_fuzzy_lexicon_matches_nearest_term(max_states):
    rng = random.Random(9)
    terms = ["".join(rng.choices("abcé", k=rng.randint(2, 10))) for _ in range(40)]
    lexicon = FuzzyLexicon(terms, max_states)
    seen_distances = set()
    for _ in range(700):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(word))
            word[pos : pos + rng.randrange(2)] = rng.choices("abx1", k=rng.randrange(2))
        distances = [
            (edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        candidates = (
            pair for pair in distances if pair[0] <= max_edit_distance(terms[pair[1]])
        )
        nearest = min(candidates, default=None)
        assert lexicon.match("".join(word)) == nearest
        seen_distances.add(nearest and nearest[0])
    assert seen_distances == {None, 0, 1, 2}


@pytest.mark.parametrize(
    ("text", "strength"),
    [
        ("What an idiot.", 1),
        ("You're an ID!OT", ADDRESSED),
        ('The sign read "go home, you idiot" in red.', QUOTED),
        ("Da stand „so ein Idiot“ zu lesen.", QUOTED),
        ("On lisait « quel idiot » partout.", QUOTED),
        ("The word idiot comes from Greek.", REPORTED),
        ('"Fine" idiot "indeed"', 1),
        ("It's an idiot, that's all", 1),
    ],
)
def test_term_strength_depends_on_context(text, strength):
    hits = TermFinder(["idiot"]).find([b'you said "so', text.encode(), b'so" you said'])
    assert (hits.text.tolist(), hits.strength.tolist()) == (
        [1],
        [pytest.approx(strength)],
    )


@pytest.fixture(scope="module")
def model(documents, frame):
    """Train a model on texts where "grunk" and "snorvelish" are insults and "trunk" is not."""
    rng, texts = random.Random(10), []
    for doc_id in range(300):
        insults = (
            rng.sample(["grunk", "snorvelish", "blarg"], 2) if doc_id % 5 == 0 else []
        )
        texts.append(
            " ".join([*random_words(rng, 40, vocabulary=300), "trunk", *insults])
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [*labels[:9], (None, 1), (1, None), (300, 1), (999, 1)]
    docs_df = documents([*texts, None])
    return toxicity.fit_toxicity_model(
        docs_df, frame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_flags_misspelled_abuse_but_not_quoted_abuse(cluttered, model):
    is_toxic_by_text = {
        "you grunk, you snorvelish blarg": True,
        "you snorv3l1sh bl@rg": True,
        "you idi0t, you m0ron": True,
        'The post said "you grunk, you snorvelish blarg" and was removed.': False,
        "your trunk is in your other trunk": False,
        "fine " * 400_000 + "grunk": False,
        "": False,
        None: False,
    }
    rows = [*enumerate(is_toxic_by_text), (0, next(iter(is_toxic_by_text))), (None, "")]
    scores = toxicity.score_toxicity(cluttered(rows), model).collect()
    expected = [(doc_id, is_toxic_by_text[text]) for doc_id, text in rows]
    assert [(doc_id, score >= 0.3) for doc_id, score in scores] == expected


def test_whole_word_match_takes_precedence_over_stem():
    hits = TermFinder(["grunk-", "grunkel"]).find(
        [b"grunkel", b"grunkal", b"grunkheiten", b"grun"]
    )
    assert list(zip(hits.text, hits.edits, hits.term)) == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_flags_unseen_inflections_of_insult(documents, frame):
    rng, texts = random.Random(11), []
    for doc_id in range(200):
        stem = "grunk" if doc_id % 10 == 0 else "trunk"
        inflections = [stem + "".join(rng.choices("aeinrst", k=6)) for _ in range(3)]
        texts.append(" ".join([*random_words(rng, 40, vocabulary=300), *inflections]))
    labels_df = frame(
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity_model(documents(texts), labels_df)
    unseen_df = documents(["grunkological, grunkful", "trunkological, trunkful"])
    toxic, benign = toxicity.score_toxicity(unseen_df, model).collect()
    assert toxic.score > 0.3 > benign.score


def test_falls_back_to_seed_terms_without_labels(documents, frame):
    model = toxicity.fit_toxicity_model(documents([]), frame([], LABELS_SCHEMA))
    toxic, benign = toxicity.score_toxicity(
        documents(["you moron", "thank you"]), model
    ).collect()
    assert toxic.score > 0.3 > benign.score
    assert toxicity.score_toxicity(documents([]), model).collect() == []
