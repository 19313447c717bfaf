import random

from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, documents, odd_documents
from usagebook.llm.line_dedup import remove_repeated_passages


def expected(texts, least):
    """Brute force over all windows of words: what is left when those that have occurred before are cut."""
    seen, out = {}, []
    for d, text in enumerate(texts):
        words, gone = text.split(), set()
        for a in range(len(words) - least + 1):
            e = seen.setdefault(tuple(words[a:a + least]), (d, a))
            if e != (d, a):
                gone |= set(range(max(a, e[1] + least) if e[0] == d else a, a + least))
        lines, at = [], 0
        for line in text.split("\n"):
            n = len(line.split())
            left = [w for i, w in enumerate(line.split(), at) if i not in gone]
            if left or not n and not {at - 1, at} <= gone:
                lines.append(" ".join(left))
            at += n
        out.append("\n".join(lines))
    return out


def test_equals_brute_force(spark):
    r = random.Random(4)
    pool = [" ".join(f"w{r.randint(0, 99)}" for _ in range(r.randint(1, 9))) for _ in range(30)]
    shared = [pool[:6], pool[3:9], pool[10:14]]
    texts = []
    for i in range(40):
        lines = []
        for _ in range(r.randint(1, 4)):
            lines += r.choice(shared) if r.random() < 0.5 else [f"own {i} {r.random()} text", r.choice(pool), ""]
        texts.append("\n".join(lines))
    got = {x.doc_id: x.text for x in remove_repeated_passages(documents(spark, texts), 12).collect()}
    want = expected(texts, 12)
    assert [got[i] for i in range(len(texts))] == want
    assert want != texts


def test_passages_inside_lines_and_across_line_ends(spark):
    """Random words; copies begin and end anywhere, also over themselves, and are broken into lines differently."""
    r = random.Random(5)
    source = [f"w{r.randint(0, 60)}" for _ in range(200)]
    texts = []
    for i in range(120):
        words = []
        for _ in range(r.randint(1, 5)):
            a = r.randint(0, 180)
            words += r.choice([source[a:a + r.randint(5, 40)], [f"own{i}"] * r.randint(1, 30), source[a:a + 3] * r.randint(1, 12)])
        texts.append("".join(w + r.choice(["\n", " ", " ", " "]) for w in words) + "end")
    for least in (12, 13):
        got = {x.doc_id: x.text for x in remove_repeated_passages(documents(spark, texts), least).collect()}
        assert [got[i] for i in range(len(texts))] == expected(texts, least)


def test_a_passage_set_into_longer_lines(spark):
    passage = " ".join(f"word{i}" for i in range(54))
    broken = passage.replace("word20 ", "word20\n")
    texts = [f"One begins {passage} and goes on.", f"Two has {passage} in it.\nMore.", f"Three\nsays {broken}\nlast", f"{broken} four"]
    got = [(r.text, r.removed_lines) for r in remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(texts[0], 0), ("Two has in it.\nMore.", 1), ("Three\nsays\nlast", 2), ("four", 2)]


def test_only_later_copies_of_long_passages_go(spark):
    passage = " ".join(f"word{i}" for i in range(51))
    texts = [f"First.\n{passage}\nEnd.", f"Second.\n  {passage} \nOther end.", "First.\nEnd.", passage, f"{passage}\n{passage}"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("Second.\nOther end.", 1), 2: (texts[2], 0), 3: ("", 1), 4: ("", 2)}


def test_odd_rows_keep_their_columns(spark):
    docs = odd_documents(spark).selectExpr("*", "5 as id", "6 as removed", "7 as line")
    got = remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    # Of one word repeated 3,000 times, the first 50 stay.
    want = docs.withColumn("text", F.when(F.col("text") == "word " * 3000, F.lit(("word " * 50).strip() + " ")).otherwise(F.col("text")))
    assert sorted(map(str, got.drop("removed_lines").collect())) == sorted(map(str, want.collect()))
    assert remove_repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0
