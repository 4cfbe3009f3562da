"""Tokens, personal data, languages and toxicity on small rows, against other libraries and plain rules."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import bpe, langid, pii, toxicity
from marketlake.llm.letters import letter_codes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = ["", " \n\t", "don't STOP", "x" * 3000, "ΑΣ é ﬁ", "<|startoftext|>Hi<|endoftext|>", "12 345", "a\x1cb\xa0c", "thed" * 100 + "'s"]


@pytest.fixture(scope="module")
def codecs():
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(VOCABULARY)
    theirs.no_padding()
    theirs.no_truncation()
    with open(VOCABULARY, encoding="utf-8") as file:
        return bpe.WordBpe(file.read()), theirs


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.sampled_from(ODD_TEXTS), st.text(alphabet="abcdefgéüñß '.,!?#1234\nTHE", max_size=400)))
def test_tokens_equal_the_tokenizers_library(codecs, text):
    ours, theirs = codecs
    ids = theirs.encode(text, add_special_tokens=False).ids
    assert ours.encode(text).tolist() == ids
    assert ours.decode(np.array(ids, np.int32)) == theirs.decode(ids, skip_special_tokens=False)


def test_codec_columns_take_null_and_empty_texts(spark):
    encode, decode, recode = bpe.codec(spark, VOCABULARY)
    rows = spark.createDataFrame([(1, "Hello world"), (2, None), (3, "")], "id int, text string")
    found = rows.select("id", encode("text").alias("ids"), recode("text").alias("both")).withColumn("back", decode("ids")).orderBy("id").collect()
    assert [r["back"] for r in found] == ["hello</w> world</w>", "", ""]
    assert all(r["ids"] == r["both"]["ids"] and r["back"] == r["both"]["text"] for r in found)
    assert rows.limit(0).select(encode("text")).collect() == []


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in match.split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and pii.luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()

    found = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="ab@@..--++ ()0123456789", max_size=80))
def test_pattern_kinds_equal_regular_expressions(text):
    assert [s for s in pii.find_spans(text, pii.anchors()) if s[0] in pii.PATTERN_KINDS] == plain_spans(text)


def test_cued_kinds():
    # Names, numbers and keys here are made up for the test.
    text = 'See ftp://ann:word@host.example, IBAN GB82 WEST 1234 5698 7654 32 and token = "abcdefghij0123456789"; account 12-34-56-78. My tokens: none.'
    found = {kind: text[a:b] for kind, a, b in pii.find_spans(text, pii.anchors())}
    assert found["iban"] == "GB82 WEST 1234 5698 7654 32"
    assert found["login"] == "ann:word@host.example"
    assert found["secret"] == "abcdefghij0123456789"
    assert found["account"] == "12-34-56-78"


@pytest.mark.parametrize(("before", "value", "kind"), [
    # Names, numbers and keys here are made up for the test.
    ("account number: ", "12345678", "account"), ("Passport No. ", "123456789", "account"), ("SSN is ", "123-45-6789", "account"),
    ("IBAN number ", "GB82 WEST 1234 5698 7654 32", "iban"), ("iban: ", "NO9386011117947", "iban"),
    ("https://", "ann:" + "k3y" * 400 + "@host.example", "login"), ("https://", "k3y" * 400 + "@host.example", "login")])
def test_linking_words_and_long_logins(before, value, kind):
    assert (kind, len(before), len(before + value)) in pii.find_spans(before + value, pii.anchors())


def test_personal_data_takes_null(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a@b.example",)], "text string")
    assert [len(r[0]) for r in rows.select(pii.personal_data("text")).collect()] == [0, 0, 1]


def made_up_documents(spark, n=400):
    """Sentences from two invented vocabularies; every fourth text has an insult in it."""
    pick = random.Random(3)
    words = {"aa": ["the", "thing", "with", "another", "wheel", "that"], "bb": ["der", "und", "nicht", "schön", "über", "zwei"]}
    rows = []
    for i in range(n):
        lang = ("aa", "bb")[i % 2]
        text = [pick.choice(words[lang]) for _ in range(pick.randint(5, 60))]
        if toxic := i % 4 < 1 or i % 8 == 5:
            text.insert(pick.randrange(len(text)), "idiot")
        rows.append((i, " ".join(text), lang, int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_language_and_toxicity_of_unseen_texts(spark):
    documents = made_up_documents(spark)
    seen, unseen = documents.where("doc_id < 300"), documents.where("doc_id >= 300")
    languages = langid.train(seen)
    found = unseen.select("lang", langid.predictor(unseen, languages)("text").alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in found]) > 0.97
    scores = dict(toxicity.toxicity_scores(documents, seen.select("doc_id", "toxic"), languages).collect())
    assert len(scores) == 400 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[r["doc_id"]] >= 0.5) == bool(r["toxic"]) for r in unseen.collect()]) > 0.95


def test_thresholds_come_from_all_rows_not_learned(spark):
    documents = made_up_documents(spark)
    learned = toxicity.training_rows(documents.select("doc_id", "toxic"), 100)
    languages = langid.train(documents)
    answered = toxicity.answers(documents, toxicity.train(documents, learned), languages)
    own, _ = toxicity.thresholds(answered, documents.select("doc_id", "toxic").join(learned, "doc_id", "left_anti"))
    assert learned.count() < 200 and set(own) == {"aa", "bb"}


def test_one_toxic_text_in_a_thousand_is_learned(spark):
    pick = random.Random(6)
    rows = [(i, " ".join(pick.choices(["the", "thing", "with", "another"], k=9) + ["idiot"] * (i % 1000 == 0)), "aa", int(i % 1000 == 0)) for i in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    scores = toxicity.toxicity_scores(documents, documents.select("doc_id", "toxic"), langid.train(documents, 200), sample_rows=400)
    assert {r[0] for r in scores.where("score >= 0.5").select("doc_id").collect()} == {i for i in range(20_000) if i % 1000 == 0}


def test_rare_languages_are_learned(spark):
    pick = random.Random(4)
    words = {"aa": ["the", "thing", "with", "another"], "bb": ["der", "und", "nicht", "zwei"], "cc": ["kaksi", "yksi", "sekä", "hyvä"]}
    spoken = ["cc" if i % 500 == 0 else ("aa", "bb")[i % 2] for i in range(5000)]
    rows = [(i, " ".join(pick.choices(words[lang], k=12)), lang) for i, lang in enumerate(spoken)]
    model = langid.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=100)
    assert model.languages == ["aa", "bb", "cc"]
    assert [model.predict(letter_codes(" ".join(pick.choices(words[x], k=12))))[0] for x in words] == ["aa", "bb", "cc"]


def test_models_take_odd_and_empty_tables(spark):
    odd = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 !", None), (4, "word", None)], "doc_id long, text string, lang string")
    for rows in (odd, odd.limit(0)):
        languages = langid.train(rows)
        assert {r[0]["lang"] for r in odd.select(langid.predictor(odd, languages)("text")).collect()} == {"und"}
        assert {r[0] for r in toxicity.toxicity_scores(odd, rows.select("doc_id", F.lit(1).alias("toxic")), languages).select("score").collect()} == {0.0}
    assert not len(letter_codes("12 !"))
