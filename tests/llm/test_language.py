"""Language ID: held-out texts are told apart, whatever their length or case."""

import random

from tidemark.llm.language import learn_profiles, ngram_counts, predict_language

# syllables of two made-up languages
SYLLABLES = {"aa": ["ka", "to", "mi", "ne", "su"], "bb": ["sch", "ung", "en", "ver", "keit"]}


def test_ngrams_know_word_borders():
    grams, counts = ngram_counts("Ab,, ab!")
    code = lambda letters: sum((1 if x == " " else ord(x)) << 21 * i for i, x in enumerate(reversed(letters)))
    assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == {code(x): 2 for x in ("a", "b", " a", "ab", "b ", " ab", "ab ")}
    assert len(ngram_counts("12 !")[0]) == len(ngram_counts("")[0]) == 0


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(5)
    word = lambda lang: "".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(5 + i % 40)), lang, 1.0) for i, lang in enumerate(["aa", "bb"] * 100)]
    odd = [(900, None, "aa", None), (901, "", None, None), (902, "12 !?", "bb", None), (None, "SCHUNG verkeit", None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score double")
    found = {x.doc_id: x for x in predict_language(docs, learn_profiles(docs.filter("doc_id < 100"))).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i].lang_pred == lang and 0.5 <= found[i].score <= 1 for i, _, lang, _ in rows[100:])
    assert [found[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "bb"]
    empty = learn_profiles(docs.limit(0))
    assert predict_language(docs, empty).filter("lang_pred = 'und' and score = 0").count() == len(rows) + len(odd)
