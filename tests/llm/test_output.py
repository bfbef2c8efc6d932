"""Mixing, token files and counts, search, urls, main text and surrogates on small made-up rows."""

import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airsift.llm import main_text, mixing, surrogates, token_counts, token_files, tokenizing, url_filter
from airsift.session import new_output_dir

ODD = [(1, None), (2, ""), (3, " \n\n x"), (4, "Don't stop, 12 o'clock."), (4, "Don't stop, 12 o'clock."), (6, "word " * 9_000)]


def whole():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("targets", [[900.0], [5000.0, 10.0, 0.0, 777.0], [64.0] * 9])
def test_quotas_equal_ranking_all_quotients(spark, targets):
    table = spark.createDataFrame([(f"s{k}", k, t) for k, t in enumerate(targets)], "source string, place int, target double")
    got = {(g.place, g.shard): g.blocks for g in mixing.block_quotas(table, 8, 3).collect()}
    for shard in (1, 2, 3):
        seats = int(sum(targets) / 8 * shard / 3 + 0.5)
        ranked = sorted((-t / (2 * k - 1), place) for place, t in enumerate(targets) for k in range(1, seats + 2) if t)[:seats]
        for place in range(len(targets)):
            assert sum(got[place, s] for s in range(1, shard + 1)) == sum(p == place for _, p in ranked)


def test_mix_reaches_targets_and_caps(texts):
    rows = [(k, "w " * (k % 50), "a" if k % 10 else "b") for k in range(3000)] + [(9000, "one two", "c"), (9001, None, None), (9002, "", "d")]
    got = mixing.mix_sources(texts(rows)).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
        F.max(F.expr("taken - 3 * size")).alias("over")).collect()
    by = {g.source: g for g in got}
    total = sum(g.size for g in got)
    assert by["c"].target == 6 and by["b"].target == 3 * by["b"].size and abs(sum(g.target for g in got) - total) < 1e-6
    assert all(abs(g.taken - g.target) <= 64 and g.over <= 0 for g in got)
    assert mixing.mix_sources(texts([])).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, texts):
    path = new_output_dir(spark, "tokens")
    token_files.write_tokens(texts(ODD), path)
    files = token_files.token_starts(spark.read.parquet(path)).orderBy("start").collect()
    encode, start = whole(), 0
    for (doc_id, text), row in zip(ODD, files):
        ids = encode.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.tokens) == (doc_id, start, ids)
        start += len(ids)
    sums = token_files._checksums(spark.read.parquet(path)).where("doc_id = 1").first()
    assert sums.ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())


def test_letters_that_change_with_their_case_and_every_end():
    encoder = tokenizing.PieceEncoder(tokenizing.read_tokenizer(None, "word_bpe_49k.json"))
    changing = [c for c in map(chr, [*range(0x20, 0x600), *range(0x1E00, 0x2000)]) if len(c.lower()) > 1 or c.lower() != c or unicodedata.normalize("NFC", c) != c]
    ends = [",", ".", "!", "%%%", "'s", "|>", "<|endoftext|>", "<|ENDOFTEXT|>.", ".)", "-", "\u0301."]
    cases = [begin + c + end for begin in ("", "Ab") for k, c in enumerate(changing) for end in (ends[k % 11], ends[(k + 5) % 11])] + ["", "\n", "1.5,"]
    plain = whole()
    expected = [plain.encode(x, add_special_tokens=False).ids for x in (" ".join(cases), *cases[::9])]
    ids, bounds = encoder.encode(pa.array([" ".join(cases), *cases[::9]]))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected
    assert [encoder.spans(x)[0].tolist() for x in cases[::9]] == expected[1:]


def test_sections_add_up_to_the_document(texts):
    got = token_counts.section_tokens(texts(ODD[:4] + ODD[5:])).collect()
    for doc_id, text in ODD[:4] + ODD[5:]:
        own = [g for g in got if g.doc_id == doc_id]
        assert sum(g.n_tokens for g in own) == len(whole().encode(text or "", add_special_tokens=False).ids)
        assert sum(g.n_chars for g in own) == len(text or "")


def test_tokens_across_boundaries_follow_the_rule():
    first, last, starts = np.array([0, 2, 5]), np.array([1, 6, 5]), np.array([0, 4, 6])
    assert [token_counts.allocate(first, last, starts, r).tolist() for r in token_counts.RULES] == [[0, 0, 1], [0, 2, 1], [0, 0, 1]]


def test_url_rules_and_models(spark):
    good = [(k, f"http://site{k}.example.com/news/{k}") for k in range(200)]
    bad = [(k + 500, f"https://x{k}.example.net/es/zzqxw{k}") for k in range(200)]
    odd = [(901, None), (902, "no url"), (903, "http://A.Example.COM/en/x?y"), (904, "http://www.example.com/en/"),
           (905, "http://a.org/news/5"), (906, "http://q.org/es/zzqxw77"), (907, "x://com?"), (908, "ftp://notcom/")]
    got = {g.page_id: g for g in url_filter.judge_urls(spark.createDataFrame(good + bad + odd, "page_id long, url string")).collect()}
    assert (got[903].host, got[903].path, got[903].rule, got[903].verdict) == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[904].rule == "www.example.com/en/" and got[907].rule is None and got[908].rule is None
    assert (got[901].host, got[902].path) == ("", "") and all(g.verdict in ("allow", "block") for g in got.values())
    assert (got[905].verdict, got[906].verdict) == ("allow", "block")


def test_urls_of_any_script_are_learned(spark):
    rows = [(k, f"http://a{k}.com/погода{k}") for k in range(100)] + [(k + 100, f"http://a{k}.net/es/казино{k}") for k in range(100)]
    rows += [(901, "http://b.org/погода7"), (902, "http://b.org/казино7")]
    got = {g.page_id: g for g in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == 202 and got[901].score > got[902].score
    assert (got[901].verdict, got[902].verdict) == ("allow", "block")


def test_blocks_of_broken_markup():
    html = '<title>t</title><p>a&amp;b <b>c<br>d<p>e<script>x("</p>")</script></div><!-- <p>no --><a href="?a>b">link</a><p'
    assert [b.text for b in main_text.leaf_blocks(html)] == ["a&b c d", "elink"]
    assert main_text.leaf_blocks(None) == main_text.leaf_blocks("") == []


def test_text_after_hidden_elements_stays():
    def read(html):
        return " ".join(b.text for b in main_text.leaf_blocks(html))

    assert read('<p>a <svg width="1"/>b</p><p>c <math/>d</p><svg><text>x</text></svg><p>e') == "a b c d e"
    assert read("<p>a</p><iframe><p>b</p><object><iframe><p>c</p>") == "a b c"
    assert read("<p>a</p><script/><p>b</p>") == "a"


def test_personal_data_is_replaced_alike(texts):
    # made-up addresses, numbers and people for the test
    rows = [(1, "Mail Bob.S@Shop.com, +1 (017) 555-7713"), (2, "bob.s@shop.com or +1 017-555-7713; Alice Miller 10.0.0.1"),
            (3, None), (4, ""), (5, "v1.2.3.4.5 and 12345678"), (6, "4111 1111 1111 1111"), (6, "4111 1111 1111 1111")]
    got = {g.doc_id: g for g in surrogates.replace_personal_data(texts(rows), "key").collect()}
    mail, phone = got[1].text.split(", ")
    assert mail.split()[1] in got[2].text and mail.split()[1] != "Bob.S@Shop.com"
    assert phone.replace("(", "").replace(") ", "-") in got[2].text and "Alice" not in got[2].text and "10.0.0.1" not in got[2].text
    assert [got[k].text for k in (3, 4, 5)] == [None, "", "v1.2.3.4.5 and 12345678"]
    card = [int(c) for c in got[6].text.replace(" ", "")]
    checksum = sum(card[1::2]) + sum(sum(divmod(2 * c, 10)) for c in card[::2])
    assert len(card) == 16 and checksum % 10 == 0
    assert surrogates.replace_personal_data(texts([]), "key").count() == 0


def test_credentials_in_any_capitals(texts):
    secret = "9233a8ecf7c5b09fe5949719b6b82bc4"  # made up for the test
    mixed = secret[:16] + secret[16:].upper()
    rows = [(1, f"token {secret}"), (2, f"TOKEN = \"{secret.upper()}\""), (3, f"Token {mixed}")]
    got = {g.doc_id: g.text for g in surrogates.replace_personal_data(texts(rows), "key").collect()}
    new = got[1].removeprefix("token ")
    assert new != secret and len(new) == 32 and new == new.lower()
    assert got[2] == f"TOKEN = \"{new.upper()}\""
    assert got[3].removeprefix("Token ").lower() == new and got[3] != f"Token {new}"


def test_surnames_never_run_out(spark):
    names = spark.range(5000).selectExpr("'surname' AS kind", "concat('N', translate(id, '0123456789', 'abcdefghij')) AS entity")
    mails = spark.range(900).selectExpr("'email' AS kind", "concat(char(97 + id div 36), '@', char(97 + id % 36), '.com') AS entity")
    got = surrogates.draw_surrogates(names.union(mails), "key")
    assert got.count() == got.select("kind", "surrogate").distinct().count() == 5900


def test_people_of_several_languages(texts):
    # made-up people for the test
    rows = [(1, "Yesterday Jürgen Müller-Lahn came. The train of Müller was late."), (2, "Then Mr. Okonkwo and Mme Duvalier left; Okonkwo's bag stayed."),
            (3, "Je m'appelle Zinédine Duvalier. Jean-Pierre O'Brien, Inés de la Cruz"), (4, "Will this work? The Rose is red."), (5, "Пришла Ирина Белова, а Белова молчала")]
    got = {g.doc_id: g for g in surrogates.replace_personal_data(texts(rows), "key").collect()}
    left = " ".join(got[k].text for k in (1, 2, 3, 5))
    for name in "Jürgen Müller Lahn Okonkwo Duvalier Zinédine Jean Pierre O'Brien Inés Cruz Ирина Белова".split():
        assert name not in left, name
    words = got[1].text.split()
    assert words[0] == "Yesterday" and words[2].split("-")[0] == words[7] and got[1].n_replaced == 4
    assert got[4].text == rows[3][1] and got[4].n_replaced == 0
