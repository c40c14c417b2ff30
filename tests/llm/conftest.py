import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Texts made up for the tests: null, empty, blank, odd white space, symbols, accents, repeats, long words.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Zwei  Wörter\n", "a b c a b c a b c", "The DOG's tail,\tisn't\x0bit?\n\n#*$ %&|<>",
    "x" * 5000, "same line\nsame line\n  \nother", "é́   İ ﬁ ß <|endoftext|>a", "1 2 3 123 4,5 it's 'TWAS",
    "日本語 текст عربى", "nul\x00 \x1c sep   mark", "word " * 3000,
]


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, sources=("a", "b", None)):
        return spark.createDataFrame(
            [(i, t, None, sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD_TEXTS)
