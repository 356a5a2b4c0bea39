"""Small tables for the corpus operators. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, kept string, items string"


def table(spark, texts, langs=None):
    """Documents with the given texts, and extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i, "en"), "site", None, -1, "x", None) for i, t in texts], SCHEMA)


def odd_texts(seed=1):
    """Null, empty, blank, very long and repeated texts, shared passages, and a long run of one letter."""
    draw = random.Random(seed)
    names = ["alpha", "beta", "gamma", "delta", "été", "niño", "Über", "x", "12", "the", "of"]

    def prose(n):
        return " ".join(draw.choice(names) + str(draw.randrange(60)) for _ in range(n))

    shared, other = prose(70), prose(55)
    texts = [None, "", " \n\t ", "one", "a" * 3000, "a" * 2000, prose(5000), shared, shared, prose(30) + " " + shared + " " + prose(20),
             shared.replace(" ", "\n", 7), other + "\n" + prose(9), prose(3) + "  " + other, "a b " * 300, "a b " * 100, prose(60), "日本語 " * 80, "日本語 " * 70]
    return [(i * 3 % 19, t) for i, t in enumerate(texts)] + [(7, shared), (7, shared)]
