"""Quality rules, fingerprints, model scores, personal data and licences against plain Python."""

import base64
import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

from textlens.llm import license_texts
from textlens.llm.language_model import score_documents
from textlens.llm.license_texts import LICENSE_TEXTS
from textlens.llm.licenses import scan_licenses
from textlens.llm.privacy import base_spans, find_personal_data, redact
from textlens.llm.quality import BANDS, ENTROPY_TOKENS, _measure, judge_documents, word_tokens
from textlens.llm.simhash import near_duplicates
from textlens.llm.vocabularies import byte_encoding, tokenizer_file

SPACE = r"[\x20\x09-\x0D]"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes, linked):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def plain_tokenizer_measures(words, pieces, ranks):
    """Characters per token, byte share and entropy, token by token."""
    found = [i for word in words for i in pieces.encode(word)]
    tokens = [i for word in words for i in ranks.encode_ordinary(" " + word)]
    count = max(1, len(tokens) // ENTROPY_TOKENS)
    parts = [[] for _ in range(count)]
    for i, token in enumerate(tokens):
        parts[i * count // len(tokens)].append(token)
    shares = [sum(-n / len(part) * math.log2(n / len(part)) for n in Counter(part).values()) / math.log2(len(part))
              for part in parts if len(part) > 1]
    return (sum(map(len, words)) / len(found), sum(map(pieces.is_byte, found)) / len(found),
            sum(shares) / len(shares) if shares else 0)


def test_quality_measures(docs, no_docs, texts):
    vocabularies = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pieces, ranks = SentencePieceProcessor(model_proto=vocabularies[0]), byte_encoding(vocabularies[1])
    rows = judge_documents(docs, *vocabularies).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        words = words_of(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        measures = row.chars_per_token, row.byte_share, row.token_entropy
        assert measures == (pytest.approx(plain_tokenizer_measures(words, pieces, ranks)) if words else (None,) * 3)
        assert not (row.kept and row.base_failed)
    assert judge_documents(no_docs, *vocabularies).count() == 0


PROSE = {
    "en": """The ferry left an hour late because fog still covered the harbour, and nobody on deck seemed to mind.
        An old carpenter was telling two students how bridges used to be built from oak, while their teacher wrote
        letters she would never send. When the sun finally broke through, we could see white houses along the far
        shore, a church without its tower, and several fishing boats waiting for the tide to turn.""",
    "de": """Die Fähre fuhr eine Stunde zu spät ab, weil noch dichter Nebel über dem Hafen lag, doch an Deck störte
        das niemanden. Ein alter Tischler erzählte zwei Schülern, wie man früher Brücken aus Eichenholz baute,
        während ihre Lehrerin Briefe schrieb, die sie nie abschicken würde. Als endlich die Sonne durchkam, sahen
        wir weiße Häuser am anderen Ufer und mehrere Boote, die auf das Wasser warteten.""",
    "es": """El barco salió con una hora de retraso porque la niebla todavía cubría el puerto, pero a nadie parecía
        importarle. Un viejo carpintero contaba a dos estudiantes cómo se construían antes los puentes de roble,
        mientras su maestra escribía cartas que nunca iba a enviar. Cuando por fin salió el sol, vimos casas
        blancas en la otra orilla y varias barcas que esperaban el cambio de marea.""",
    "fr": """Le bateau partit avec une heure de retard, car le brouillard couvrait encore le port, mais personne ne
        s'en plaignait. Un vieux menuisier racontait à deux élèves comment on bâtissait autrefois des ponts en
        chêne, pendant que leur institutrice écrivait des lettres qu'elle n'enverrait jamais. Quand le soleil
        perça enfin, nous vîmes des maisons blanches sur l'autre rive et quelques barques qui attendaient."""}


def test_tokenizers_tell_prose_from_marks_and_encoded_data(spark):
    # Spoiled texts are made from the prose above for this test.
    rng = np.random.default_rng(1)
    encoded = " ".join(base64.b64encode(rng.bytes(30)).decode() for _ in range(80))
    spoiled = [lambda text: " | ".join(text.split()),
               lambda text: " ".join(word + "#$%&"[i % 4] * 3 for i, word in enumerate(text.split())),
               lambda text: encoded]
    rows = [(text, name, True) for name, text in PROSE.items()] + [(PROSE["en"], None, True)]
    rows += [(spoil(text), name, False) for name, text in PROSE.items() for spoil in spoiled]
    table = spark.createDataFrame(rows, "text string, lang string, good boolean")
    judged = judge_documents(table, tokenizer_file("piece_bpe_32k.model"),
                             tokenizer_file("byte_bpe_multi_50k.tiktoken"), carry=["lang", "good", "text"]).collect()
    assert len(judged) == len(rows) and not any(row.base_failed for row in judged)
    assert [row for row in judged if row.kept != row.good] == []


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates(docs, no_docs, texts):
    rows = {row.doc_id: row for row in near_duplicates(docs, radius=12).collect()}
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 12]
    label = components(prints, links)
    assert {i: int(row.fingerprint, 16) for i, row in rows.items()} == prints
    assert {i: row.component_id for i, row in rows.items()} == label
    assert label[68] == 67 and label[64] == 3 and len(set(label.values())) > 20
    assert near_duplicates(no_docs).count() == 0


def test_model_scores(docs, no_docs, texts):
    held_out = F.col("doc_id") % 7 == 2
    rows = score_documents(docs, held_out, order=3, prior=4.0, block_bytes=3_000, shard_bytes=9_000).collect()
    tokens = {i: (text or "").encode().lower().split() + [b"\n"] for i, text in texts.items()}
    training = [tokens[i] for i in [*texts, 5] if i % 7 != 2]
    counts = [Counter(tuple(t[i:i + n]) for t in training for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total, distinct = sum(counts[0].values()), len(counts[0])

    def chance(gram):
        if len(gram) == 1:
            return (counts[0][gram] + 1) / (total + distinct + 1)
        return (counts[len(gram) - 1][gram] + 4 * chance(gram[1:])) / (counts[len(gram) - 2][gram[:-1]] + 4)

    assert len(rows) == len(texts) + 1
    for row in rows:
        own = tokens[row.doc_id]
        grams = [tuple(own[max(0, i - 2):i + 1]) for i in range(len(own))]
        assert row.held_out == (row.doc_id % 7 == 2) and row.train_tokens == total
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[0][(t,)] > 0 for t in own))
        assert math.isclose(row.base_score, sum(math.log10(chance((t,))) for t in own), rel_tol=1e-9)
        assert math.isclose(row.score, sum(math.log10(chance(g)) for g in grams), rel_tol=1e-9)
    assert score_documents(no_docs, held_out).count() == 0


def test_model_predicts_held_out_texts_better_than_single_words(spark):
    cycle = "one two three four five six seven eight nine ten".split() * 4
    table = spark.createDataFrame([(i, " ".join(cycle[i % 10:i % 10 + 20])) for i in range(70)], "doc_id long, text string")
    unseen = score_documents(table, F.col("doc_id") % 7 == 2, prior=1.0).where("held_out").collect()
    assert len(unseen) == 10 and all(row.score > row.base_score / 2 for row in unseen)


def test_personal_data(spark, docs, no_docs):
    # Addresses and numbers are made up; the card number is a public test number.
    cases = {
        "é mail a.b@c-d.ef, or +1 (017) 555-7713": "é mail [EMAIL], or [PHONE]",
        "1.2.3.4 1.2.3.999 4111 1111 1111 1111 4111 1111 1111 1112": "[IP] 1.2.3.999 4111 1111 1111 1111 4111 1111 1111 1112",
        "card 4111-1111-1111-1111.": "card [CARD].", "a@b.c_d@e.f": "[EMAIL][EMAIL]", "": "",
        "7" * 30_000 + " " + "a" * 30_000: "7" * 30_000 + " " + "a" * 30_000}
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(cases)], "doc_id long, text string, spans string")
    found = find_personal_data(table).select("doc_id", redact(F.col("text"), F.col("spans")).alias("text"))
    assert [row.text for row in found.orderBy("doc_id").collect()] == list(cases.values())
    assert find_personal_data(docs).where("size(spans) > 0").count() == 0
    assert find_personal_data(no_docs).count() == 0


def test_spans_like_regular_expressions(spark):
    """Kinds and places in random mixes of the characters that matter, and in a text with very many addresses."""
    rng = random.Random(3)
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return [True, all(int(p) <= 255 for p in text.split(".")) if kind == 1 else True,
                12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]

    texts = ["".join(rng.choices(["é", "a", "@", ".", "-", " ", "+", "(", "1", "20", "255", "4111", "a@b.c", "1.2"], k=rng.randint(1, 60)))
             for _ in range(400)] + [" ".join(f"u{i}@ex.org" for i in range(40_000))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for row in table.select("text", base_spans(F.col("text")).alias("spans"), redact(F.col("text"), base_spans(F.col("text"))).alias("clean")).collect():
        expected = sorted((m.start(), kind, m.end(), m[0]) for kind, p in enumerate(patterns) for m in re.finditer(p, row.text) if valid(kind, m[0]))
        assert [(s.start, s.kind, s.end, s.text) for s in row.spans] == expected
        clean, at = "", 0
        for start, kind, end, _ in expected:
            if start >= at:
                clean += row.text[at:start] + ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]")[kind]
            at = max(at, end)
        assert row.clean == clean + row.text[at:]


def test_words_that_occur_by_chance(spark):
    """Rare words beside an address do not reveal it, nor do the words of a text with many copies."""
    rng = random.Random(4)
    made = iter({"".join(rng.choices("bcdfghklmnprst", k=9)) for _ in range(9_000)})
    texts = [f"{' '.join(next(made) for _ in range(5))} the house" + f" u{i}@example.org" * (i % 4 == 0) for i in range(1_500)]
    texts += [texts[0]] * 20 + [texts[4].split()[0]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert find_personal_data(table).where(F.exists("spans", lambda s: s["kind"] == 4)).count() == 0


def test_words_that_reveal_an_entity(spark):
    # A made-up person whose name stands beside one address in different texts.
    beside = [f"{w} Kowalska writes from anna@example.org to {w * 2}" for w in "ab cd ef gh ij kl mn".split()]
    others = [f"she writes from home to number {i}" for i in range(200)] + ["only Kowalska here", None]
    table = spark.createDataFrame(list(enumerate(beside + others)), "doc_id long, text string")
    texts = find_personal_data(table).select(redact(F.col("text"), F.col("spans")).alias("text")).collect()
    changed = {row.text for row in texts if "[" in (row.text or "")}
    assert changed == {t.replace("Kowalska", "[TERM]").replace("anna@example.org", "[EMAIL]") for t in beside} | {
        "only [TERM] here"}


def test_words_that_reveal_a_rare_entity(spark):
    # Made-up people whose names stand beside addresses found in one or two documents.
    found = ["Nowak at jan@example.org now", "Lis at ewa@example.org", "as Lis at ewa@example.org"]
    others = ["now at home with an org"] * 1_000 + ["ask Nowak"]
    table = spark.createDataFrame(list(enumerate(found + others)), "doc_id long, text string")
    texts = find_personal_data(table).select(redact(F.col("text"), F.col("spans")).alias("text")).distinct().collect()
    assert {row.text for row in texts} == {
        "Nowak at [EMAIL] now", "[TERM] at [EMAIL]", "as [TERM] at [EMAIL]", "now at home with an org", "ask Nowak"}


def test_words_that_reveal_an_entity_from_afar(spark):
    # Made-up letters with a name at the head and an address at the foot.
    body = " and so on and so on" * 20
    letters = [f"Zielinska{body} {i} ola@example.org" for i in range(3)]
    table = spark.createDataFrame(list(enumerate(letters + [body] * 500)), "doc_id long, text string")
    texts = find_personal_data(table).select(redact(F.col("text"), F.col("spans")).alias("text")).distinct().collect()
    assert {row.text for row in texts} == {body, *(f"[TERM]{body} {i} [EMAIL]" for i in range(3))}


def test_licenses(spark, docs, no_docs):
    known = spark.createDataFrame(LICENSE_TEXTS, "license string, text string")
    mit = LICENSE_TEXTS[1][1]
    table = spark.createDataFrame([
        (1, "MIT LICENCE\n\nCopyright (c) 2020 A. Person\n\n" + mit.upper().replace("\n", " \n")),
        (2, "A text.\nlicensed under CC-BY-NC 4.0"), (3, mit + " And more."), (4, None), (4, ""), (None, "the MIT licence")],
        "doc_id long, text string")
    rows = {(r.doc_id, tuple(r.licenses), r.is_license) for r in scan_licenses(table, known).collect()}
    assert rows == {(1, ("MIT",), True), (2, ("CC-BY-NC-4.0",), False), (3, (), False), (4, (), False), (None, (), False)}
    assert scan_licenses(docs, known).count() == docs.count()
    assert scan_licenses(no_docs, known).count() == 0


def test_whole_texts_of_common_licenses(spark):
    known = spark.createDataFrame(LICENSE_TEXTS, "license string, text string")
    files = sorted(Path(license_texts.__file__).with_name("license_files").glob("*.txt"))
    table = spark.createDataFrame(
        [(path.stem, "Copyright (c) 2021 A. Person\n\n" + path.read_text().replace("http:", "https:")) for path in files]
        + [("MPL-2.0_tag", "# SPDX-License-Identifier: MPL-2.0\nimport this")], "doc_id string, text string")
    rows = scan_licenses(table, known).collect()
    assert len(rows) == len(files) + 1 > 18
    for row in rows:
        assert row.licenses == [row.doc_id.split("_")[0]] and row.is_license == (not row.doc_id.endswith("_tag"))


def test_long_clean_text_is_judged_like_its_parts(spark):
    # Made-up words, drawn as often as words of ordinary prose are.
    rng = np.random.default_rng(3)
    words = np.array(["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 8))) for _ in range(400)])
    often = 1 / np.arange(1, 401)
    chosen = rng.choice(words, 400_000, p=often / often.sum())
    parts = [" ".join(part) for part in np.split(chosen, 400)]
    texts = [*parts[:3], " ".join(parts), " ".join(words[:3]) + " " + "one phrase " * 90_000]
    table = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    rows = judge_documents(table, tokenizer_file("piece_bpe_32k.model"),
                           tokenizer_file("byte_bpe_multi_50k.tiktoken")).orderBy("doc_id").collect()
    entropy = [row.token_entropy for row in rows]
    assert min(entropy[:4]) >= BANDS["en"].least_entropy > entropy[4], entropy


def test_quality_forgets_the_words_of_earlier_texts():
    # made-up words, all different
    vocabularies = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    for part in range(3):
        text = " ".join(f"q{n:x}" for n in range(part * 150_000, (part + 1) * 150_000))
        [(n_words, *_)] = zip(*_measure([text.encode()], *vocabularies), strict=True)
        assert n_words == 150_000
    assert len(word_tokens(*vocabularies)) < 400_000
