import pytest

from spindex.functions.stemmer import stem

# Pairs from the published Porter2 (English Snowball) description and its sample
# vocabulary, plus the exceptional forms.
PAIRS = {
    "consign": "consign", "consigned": "consign", "consignment": "consign",
    "consistency": "consist", "consolation": "consol", "consolatory": "consolatori",
    "consolidate": "consolid", "consolingly": "consol", "conspiracy": "conspiraci",
    "constable": "constabl", "knackeries": "knackeri", "kneeled": "kneel",
    "knightly": "knight", "knitting": "knit", "knives": "knive",
    "policies": "polici", "goals": "goal", "hoping": "hope", "skies": "sky",
    "news": "news", "sense": "sens", "others": "other", "generously": "generous",
    "communication": "communic", "caresses": "caress", "ponies": "poni", "ties": "tie",
    "cries": "cri", "gaps": "gap", "gas": "gas", "hopping": "hop", "happy": "happi",
    "relational": "relat", "formative": "format", "electrical": "electr",
    "adjustment": "adjust", "adoption": "adopt", "dying": "die", "early": "earli",
    "succeeding": "succeed", "saying": "say", "yellow": "yellow", "controll": "control",
}


@pytest.mark.parametrize("word,expected", sorted(PAIRS.items()))
def test_published_pairs(word, expected):
    assert stem(word) == expected


def test_short_and_empty_words_are_kept():
    assert stem("") == ""
    assert stem("is") == "is"


def test_curly_apostrophe_counts_as_plain():
    assert stem("it’s") == "it"


def test_non_latin_letters_pass_through_rules():
    assert stem("café—bar") == "café—bar"
