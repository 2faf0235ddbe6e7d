"""Language prediction on held-out texts of made-up languages, and texts without letters."""

import random

from pricelake.llm.language import identify_language, language_profiles


def test_held_out_texts_and_odd_rows(spark):
    pick = random.Random(2)
    # Made-up languages: words over different syllables, with some in common.
    syllables = {"aa": ["th", "er", "ing", "é"], "bb": ["sch", "ung", "er", "ß"], "cc": ["ción", "os", "ar", "é"]}
    rows = []
    for i in range(240):
        lang = pick.choice(sorted(syllables))
        text = " ".join("".join(pick.choices(syllables[lang], k=pick.randrange(1, 4))) for _ in range(40))
        rows.append((i, text, lang))
    df = spark.createDataFrame(rows + [(900, rows[0][1], None)], "doc_id long, text string, lang string")
    profiles = language_profiles(df.filter("doc_id < 120 OR doc_id = 900"))
    assert list(profiles) == ["aa", "bb", "cc"]
    got = {r.doc_id: r for r in identify_language(df, profiles).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows if i >= 120]
    assert sum(right) > 0.97 * len(right) and all(0 <= r.score <= 1 for r in got.values())

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- !"), (3, "\0"), (None, rows[0][1].upper())],
                                "doc_id long, text string")
    found = [(r.doc_id, r.lang_pred) for r in identify_language(odd, profiles).collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (3, "und"), (None, rows[0][2])]
    assert language_profiles(df.limit(0)) == {}
    assert identify_language(odd, {}).filter("lang_pred != 'und'").count() == 0
