"""Entities against the plain patterns, and terms that reveal them.  All names, addresses and numbers are made up."""

import random
import re

from fieldcast.llm import privacy

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 10 <= len(digits) <= 15
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))):
                continue
            out.append((m.start(), k, m.end()))
    return sorted(out)


def test_entities_match_the_plain_patterns():
    rng = random.Random(4)
    texts = ["a@b.c@d.e@f.g x@y @z.w", "é 4111 1111 1111 1111, 1.2.3.4.5.6.7.8 999.1.1.1 0000255.1.1.1 +1 (555) 010-9999."]
    texts += ["".join(rng.choice("a@.-+ 1 023(é") for _ in range(60)) for _ in range(9000)]
    texts += [" ".join(str(rng.randrange(10**15, 10**16)) for _ in range(30))]
    assert sum(len(plain(t)) for t in texts) > 500
    for t in texts:
        assert privacy.find_entities(t) == plain(t), t
    assert privacy.find_entities("a" * 500_000 + "1" * 500_000) == []


def test_a_name_that_stands_beside_its_address_is_found(spark):
    rng = random.Random(6)
    filler = [f"word{i}" for i in range(50)]
    say = lambda n: " ".join(rng.choices(filler, k=n))
    rows = [(i, f"{say(8)} {'Élodie' if i % 2 else 'élodie'} Quill, q@mail.example.org {say(8)}") for i in range(10)]
    rows += [(100 + i, say(60)) for i in range(40)]
    rows += [(200, "é Quill was here"), (201, None), (202, ""), (203, "copied Unique one@two.example"), (204, "x " * 50_000)]
    rows += [(300 + i, "copied Unique one@two.example") for i in range(9)]
    # Near copies: a word beside the address differs now and then.
    rows += [(400 + i, f"Rarity {'stood' if i % 5 else f'odd{i}'} r@three.example near") for i in range(40)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id int, text string, spans string")
    spans = {r.doc_id: r.spans for r in privacy.add_spans(docs).collect()}
    assert len(spans) == len(rows) and spans[200] == ["clue:2:7"] and spans[201] == spans[202] == []
    assert spans[203] == ["email:14:29"] and not any(spans[100 + i] for i in range(40))
    assert spans[401] == ["email:13:28"]
    for i in range(10):
        text = rows[i][1]
        assert f"clue:{text.index('Quill')}:{text.index('Quill') + 5}" in spans[i]
    clean = privacy.sanitise(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[200] == "é  was here" and texts[203] == "copied Unique <email>" and texts[201] is None
    assert texts[100] == dict(rows)[100] and privacy.sanitise(docs.limit(0)).count() == 0


def test_copies_and_fixed_lines_do_not_hide_a_name(spark):
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choices([f"word{i}" for i in range(300)], k=n))
    passage = [f"part{i}" for i in range(40)]
    rows = [f"{say(30)} Contact Jane Quill <jq@x.example> for details {say(30)}" for _ in range(20)]
    rows += [f"{say(30)} asked Marlow {say(1)} m@y.example {say(30)}" for _ in range(12)]
    rows += [" ".join([*passage[:20], "Marlow", "m@y.example", *passage[20:]])] * 300
    for i in range(300):  # near copies
        words = [*passage[:20], "Rarity", "r@z.example", *passage[20:]]
        words[rng.choice([*range(20), *range(22, 42)])] = f"odd{i}"
        rows.append(" ".join(words))
    rows += ["Quill and Marlow and Rarity"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    texts = [r.text for r in privacy.sanitise(docs).orderBy("doc_id").collect()]
    assert not any("Quill" in t or "Marlow" in t for t in texts)
    assert texts[-1].endswith("Rarity") and "part5" in texts[40] and "word" in texts[0]


def test_a_name_inside_its_own_address_is_found(spark):
    rng = random.Random(9)
    say = lambda n: " ".join(rng.choices([f"word{i}" for i in range(300)], k=n))
    rows = [f"{say(30)} Jane Quill <jane.quill@x.example> {say(30)}" for _ in range(12)] + ["then Quill left"]
    rows += [say(60) for _ in range(40)]  # elsewhere the address is rare
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    spans = {r.doc_id: r.spans for r in privacy.add_spans(docs).collect()}
    assert spans[12] == ["clue:5:10"]
    assert [s.split(":")[0] for s in spans[0]] == ["clue", "clue", "email"]


def test_places_of_common_words_are_not_compared(spark, monkeypatch):
    """A common word in a contact line costs no more, however many texts hold it elsewhere."""
    rng = random.Random(10)
    say = lambda n: " ".join(rng.choices([f"word{i}" for i in range(300)], k=n))
    rows = [f"{say(30)} farm Quill q@x.example {say(30)}" for _ in range(6)] + [f"{say(30)} farm {say(30)}" for _ in range(2400)]
    compared, count = {}, privacy._count_differing

    def counted(places, *keys):
        compared[keys] = places.count()
        return count(places, *keys)

    monkeypatch.setattr(privacy, "_count_differing", counted)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")  # few of them in any run of texts
    try:
        found = privacy.revealing_terms(spark.createDataFrame([(t,) for t in rows], "text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 1 and compared["term",] == 6 * privacy.PARTS
