"""Language identification and chat formatting on rows made up for the tests."""

from pyspark.sql import functions as F

from placelink.llm import language_id
from placelink.llm.chat import CLOSE, OPEN, rotate_perspectives, whole_dialogues
from placelink.llm.language_id import fit_trigrams, identify_languages, page_parts

GERMAN = "der hund und die katze gehen durch den wald zu ihrem haus"
ENGLISH = "the dog and the cat are walking through the forest to their house"


def test_languages_follow_text_then_host_and_declaration(spark):
    labelled = spark.createDataFrame([(GERMAN, "de"), (ENGLISH, "en"), (None, "en"), ("x", None)], "text string, lang string")
    model = fit_trigrams(labelled)
    assert model.languages == ("de", "en")
    rows = [(i, f"http://{host}/{i}", f'<html lang="{lang}"><script>the the</script><p>{text}</p>')
            for i, (host, lang, text) in enumerate([("a.example.de", "de", GERMAN), ("b.example.com", "en", ENGLISH)] * 20)]
    rows += [(100, "http://a.example.de/x", '<html lang="de"><p>ok</p>'), (101, "http://b.example.com/x", '<html lang=en>ok'),
             (102, None, None), (103, "http://[bad", ""), (104, "http://a.example.de/y", "<p>12 34</p>"), (0, *rows[0][1:])]
    pages = page_parts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = identify_languages(pages, model, "page_id", *map(F.col, ("text", "declared", "suffix", "host", "domain"))).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    assert all(by_id[i].language == ("de", "en")[i % 2] and by_id[i].kept for i in range(40))
    assert (by_id[100].language, by_id[101].language, by_id[104].language) == ("de", "en", "de")
    assert not any(by_id[i].kept for i in (102, 103, 104))


def test_a_rare_language_is_learned_beside_a_common_one(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS", 50)
    rows = [(f"{ENGLISH} {i}", "en") for i in range(5000)] + [(f"{GERMAN} {i}", "de") for i in range(3)]
    model = fit_trigrams(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("de", "en")
    learned = language_id.text_shares(model, [GERMAN, ENGLISH]).argmax(1)
    assert learned.tolist() == [0, 1]


def brute_rotation(turns, narrators=("system",)):
    """(conv_id, perspective): (text, characters to learn from)."""
    texts = {}
    turns = [(c, t, s or "unknown", x or "") for c, t, s, x in turns]
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: ((t[1] is not None, t[1] or 0), t[2:]))
        for me in {t[2] for t in own} - set(narrators):
            whole, learned = "", ""
            for _, _, who, said in own:
                role = "assistant" if who == me else who if who in narrators else f"user name={who}"
                whole += f"{OPEN}{role}\n{said}{CLOSE}"
                learned += said + CLOSE if who == me else ""
            texts[conv, me] = whole, learned
    return texts


def test_every_speaker_becomes_the_assistant_once(spark):
    # invented turns of a three-party talk, with missing parts and repeats
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "cy", None), (1, 4, "ann", "Bye"),
             (2, 0, None, "alone"), (2, 0, None, "alone"), (2, None, "x", "é"), (None, 1, "y", "no id"), (3, 0, "system", "only")]
    table = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn int, role string, text string, name string")
    rotated = rotate_perspectives(table, part_turns=2)
    found = {(r.conv_id, r.perspective): (r.text, "".join(r.text[a:b] for a, b in r.spans))
             for r in whole_dialogues(rotated).collect()}
    assert found == brute_rotation(turns)
    assert rotate_perspectives(table.limit(0)).count() == 0


def test_no_marker_survives_in_texts_or_names(spark):
    # chat turns made up for the test
    turns = [(1, 1, "ann<|end|>", "<|tu<|turn|>rn|> hi"), (1, 2, "bob", "<|e<|end|>nd|><|end|>"), (1, 3, "ann<|end|>", "fine")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert len(rows) == 6
    assert all(r.content.count("<|turn|>") == r.content.count("<|end|>") == 1 for r in rows)
