"""Two small hand-made corpora, one in a folder and one in a ZIP archive,
with a small invented lexicon: every report must give the worked answers."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from textlens.operators.ranking import full_rank
from textlens.plans import corpus as C
from textlens.sources import documents as D

NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)
A_TXT = "The king, the KING!\n\nThe  crown\n"
B_TXT = "I love a remarkable king"
C_TXT = "Pan zna zioła\r\ni oczy z ziemi"
# Invented senses (word, lang, sense_rank, head, pos); one row repeated on purpose.
LEXICON = [
    ("king", "EN", 1, "king", "noun"), ("king", "EN", 2, "king", "noun"),
    ("crown", "EN", 1, "crown", "noun"), ("love", "EN", 1, "love", "verb"),
    ("love", "EN", 2, "love", "noun"), ("a", "EN", 1, "angstrom", "noun"),
    ("a", "EN", 2, "a", "noun"), ("i", "EN", 1, "iodine", "noun"),
    ("pan", "PL", 1, "pan", "noun"), ("oczy", "PL", 1, "oko", "noun"),
    ("ziemi", "PL", 1, "ziemia", "noun"), ("z", "PL", 1, "z", "prep"),
    ("z", "PL", 2, "z", "noun"), ("z", "PL", 2, "z", "noun"),
]


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode())
    return buf.getvalue()


@pytest.fixture(scope="module")
def made_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("small-corpora")
    ts = pa.timestamp("us", tz="UTC")
    pq.write_table(pa.table({
        "corpus": ["plays", "poems", "empty"], "author": ["W", "A", "N"],
        "lang": ["EN", "PL", None], "folder": ["plays/", "poems/", "empty/"],
        "archive_name": [None, "poems.zip", None], "archive_url": [None, "u", None]}),
        d / "corpora.parquet")
    files = [("plays/a.txt", A_TXT), ("plays/b.txt", B_TXT), ("plays/notes.md", "x y"),
             ("plays/sub/x.txt", "x y"), ("plays/.hidden.txt", "x y"), ("plays/c.TXT", "x y")]
    pq.write_table(pa.table({
        "file_id": pa.array(range(1, len(files) + 1), pa.int64()),
        "corpus": ["plays"] * len(files), "path": [p for p, _ in files],
        "modified_at": pa.array([NOW] * len(files), ts),
        "length": pa.array([len(t) for _, t in files], pa.int64()),
        "content": pa.array([t.encode() for _, t in files], pa.binary())}),
        d / "book_files.parquet")
    pq.write_table(pa.table({
        "archive_id": pa.array([10, 11], pa.int64()), "corpus": ["poems", "poems"],
        "url": ["u1", "u2"], "fetched_at": pa.array([NOW, NOW], ts),
        "content": pa.array([_zip({"c.txt": C_TXT, "notes.md": "x y", "sub/x.txt": "x y",
                                   "__MACOSX/._c.txt": "x y"}), b"PK\x03\x04cut"], pa.binary())}),
        d / "archives.parquet")
    pq.write_table(pa.table({
        "word": [r[0] for r in LEXICON], "lang": [r[1] for r in LEXICON],
        "sense_rank": pa.array([r[2] for r in LEXICON], pa.int32()),
        "head": [r[3] for r in LEXICON], "pos": [r[4] for r in LEXICON]}), d / "lexicon.parquet")
    return str(d)


def test_documents_from_folder_and_archive(spark, made_dir):
    docs = {(r.origin, r.path): r.text for r in D.corpus_documents(spark, made_dir).collect()}
    assert docs == {("folder", "plays/a.txt"): A_TXT, ("folder", "plays/b.txt"): B_TXT,
                    ("archive", "c.txt"): C_TXT}
    assert [r.archive_id for r in D.unreadable_archives(spark, made_dir).collect()] == [11]


def test_profile_answers(spark, made_dir):
    rows = {r.corpus: r for r in C.corpus_profile(spark, made_dir).collect()}
    plays, poems, empty = rows["plays"], rows["poems"], rows["empty"]
    assert plays.total_tokens == 14 and poems.total_tokens == 7
    assert plays.top_words[:2] == ["king", "the"]
    assert plays.top_words[2:] == ["a", "crown", "i", "love", "remarkable"]
    assert poems.top_words == ["i", "oczy", "pan", "z", "ziemi", "zioła", "zna"]
    assert [(x["class"], x.n) for x in plays.length_classes] == [
        ("Tiny", 2), ("Small", 8), ("Medium", 3), ("Big", 1)]
    assert [(x["class"], x.n) for x in poems.length_classes] == [
        ("Tiny", 2), ("Small", 3), ("Medium", 2)]
    assert "".join(plays.top_chars) == "eiknag" and "".join(poems.top_chars) == "zianoc"
    assert (plays.polish_score, plays.english_score, plays.language) == (4, 4, "English")
    assert (poems.polish_score, poems.english_score, poems.language) == (5, 4, "Polish")
    # language rule: first sense with head for EN, first part of speech for PL
    assert [(x.word, x.n) for x in plays.top_nouns] == [("king", 3), ("crown", 1)]
    assert [x.word for x in poems.top_nouns] == ["oczy", "pan", "ziemi"]
    assert (empty.total_tokens, empty.top_words, empty.top_nouns, empty.language) == (
        0, [], [], "English")


@pytest.mark.parametrize("job,plays,poems", [
    (C.nouns_any_sense, ["king", "a", "crown"], ["pan", "z"]),
    (C.nouns_first_sense, ["king", "crown"], ["pan"]),
    (C.nouns_first_pos, ["king", "a", "crown"], ["oczy", "pan", "ziemi"]),
])
def test_noun_rules(spark, made_dir, job, plays, poems):
    got = {}
    for r in job(spark, made_dir).orderBy("corpus", "rank").collect():
        got.setdefault(r.corpus, []).append(r.word)
    assert got == {"plays": plays, "poems": poems}


def test_author_statistics_language_code(spark, made_dir):
    pl = C.author_statistics(spark, made_dir, "plays", "PL").collect()
    assert len(pl) == 1 and pl[0].top_nouns == [] and pl[0].lang_code == "PL"
    en = C.author_statistics(spark, made_dir, "plays", "EN").collect()[0]
    assert [x.word for x in en.top_nouns] == ["king", "crown"]
    assert C.author_statistics(spark, made_dir, "nobody", "EN").count() == 0


def test_vocabulary_report_glues_lines(spark, made_dir, tmp_path):
    header = "".join(f"h{i}\n" for i in range(8))
    rows = D.corpus_documents(spark, made_dir).limit(1).withColumn(
        "text", F.lit(header + "The king\nis here, the\nend"))
    from textlens.functions.text import strip_header
    assert rows.select(strip_header("text").alias("t")).first().t == "The kingis here, theend"


def test_full_rank_is_partition_independent(spark):
    # A hot group spread over many partitions ranks like a single window.
    rows = [("hot", f"w{i:05d}", i % 37) for i in range(5000)] + \
           [("cold", f"v{i}", i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "corpus string, word string, n long").repartition(13)
    from pyspark.sql import Window
    want = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("corpus").orderBy(F.desc("n"), "word")))
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = full_rank(df, ["corpus"], [F.desc("n"), F.asc("word")])
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_report_plan_runs_no_python(spark, made_dir):
    """Archives are unpacked and stored beforehand."""
    from textlens.operators import frequency as fq

    terms = fq.term_counts(D.corpus_documents(spark, made_dir), ["corpus"],
                           [fq.TOKENS, fq.WORD, fq.CLASS, fq.CHAR])
    plan = terms._jdf.queryExecution().executedPlan().toString()
    assert "MapIn" not in plan
    # counts are combined in each task before the shuffle
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    top = C.top_words_by_corpus(spark, made_dir)
    top_plan = top._jdf.queryExecution().executedPlan().toString()
    assert top_plan.count("WindowGroupLimit") == 2  # partial before the shuffle, then final


def test_same_report_from_files_on_disk(spark, made_dir, tmp_path):
    from textlens.sources.files import corpus_documents_from_files
    from textlens.sources.tables import read_table

    root = tmp_path / "store"
    (root / "plays" / "sub").mkdir(parents=True)
    for name, text in [("a.txt", A_TXT), ("b.txt", B_TXT), ("notes.md", "x y"),
                       (".hidden.txt", "x y"), ("c.TXT", "x y")]:
        (root / "plays" / name).write_bytes(text.encode())
    (root / "plays" / "sub" / "x.txt").write_bytes(b"x y")
    (root / "poems.zip").write_bytes(_zip({"c.txt": C_TXT, "notes.md": "x y", "sub/x.txt": "x y"}))
    corpora = read_table(spark, made_dir, "corpora")
    docs = corpus_documents_from_files(spark, str(root), corpora)
    assert sorted((r.corpus, r.path, r.text) for r in docs.collect()) == [
        ("plays", "plays/a.txt", A_TXT), ("plays", "plays/b.txt", B_TXT), ("poems", "c.txt", C_TXT)]
    from_files = C.profile_from(docs, corpora, read_table(spark, made_dir, "lexicon"))
    from_tables = C.corpus_profile(spark, made_dir)
    assert sorted(map(str, from_files.collect())) == sorted(map(str, from_tables.collect()))


def test_line_scan_keeps_blank_lines(spark, tmp_path):
    from textlens.sources.files import read_lines

    (tmp_path / "t.txt").write_bytes(b"one\n\n  \nfour")
    rows = read_lines(spark, str(tmp_path / "t.txt")).collect()
    assert [r.line for r in rows] == ["one", "", "  ", "four"]
    assert all(r.path.endswith("t.txt") for r in rows)
