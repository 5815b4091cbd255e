import html
import re
import time
from random import Random

import numpy as np

from parity.llm.html_text import _inputs, _made_page, _word_sums, blocks, extract_text, main_texts, train_labeller


def test_blocks():
    page = ("<title>t</title><script>var x='<p>no</p>'</script><!-- <p>no --><div>a<b>b</b> c<br>d &amp;&lt; &#233;</div>"
            "<p>one<p>two <i>2</i><ul><li>x<li>y</ul>tail <img src='>'>end")
    assert blocks(page)[0] == ["ab c d &< é", "one", "two 2", "x", "y", "tail end"]


def test_elements_without_text_end_where_they_should():
    for page, want in [
        ("<p>a <svg class='i' viewBox='0 0 1 1'/>b</p><p>c</p><svg><path/></svg><p>d", ["a b", "c", "d"]),
        ("<p>a</p><select name=x><p>b</p><select><option>no</select><p>c", ["a", "b", "c"]),
        ("<select-menu>a</select-menu><title-bar>b</title-bar><p>c", ["a", "b", "c"]),
        ("<p>a</p><noscript><p>b</p><iframe src=x><p>c", ["a", "b", "c"]),
        ("<template>no<template>no</template>no</template><svg><title/><svg x='/'/><text>no</text></svg><p>a", ["a"]),
        ("<p>a</p><style>no<p>no", ["a"]), ("<select/><option>no</select><p>a", ["a"]), ("<p>a</p><SVG>no</svg ><p>b", ["a", "b"]),
    ]:
        assert blocks(page)[0] == want, page
    assert blocks("<svg>" * 20_000 + "<p>a")[0] == ["a"]
    assert blocks("<select><svg a='/'>b</svg><svg>" * 5_000 + "<p>a")[0] == ["a"]


def test_time_grows_with_the_page():
    def seconds(page):
        start = time.process_time()
        blocks(page)
        return time.process_time() - start

    for part in ("<a href=x>word</a> and ", "<font>word ", "<p><font>word "):
        seconds(part * 1000)
        assert seconds(part * 40_000) < 8 * seconds(part * 10_000) + 0.2


def test_every_word_of_a_block_counts():
    start, path = "word " * 300, [np.zeros(48, np.float32)]
    assert not np.allclose(_inputs([start + "newsletter"], path), _inputs([start + "afternoons"], path))
    texts = [start + "end", "a", start * 3 + "tail"]
    for got, want in zip(_word_sums(texts, 40), _word_sums(texts)):
        assert np.allclose(got, want, rtol=1e-3)


def test_labels_unseen_layouts():
    weights, rng, right, total = train_labeller(), Random(77), 0, 0
    for _ in range(100):
        page, labels = _made_page(rng)
        texts = blocks(page)[0]
        right += main_texts([page], weights)[0] == "\n".join(t for t, keep in zip(texts, labels) if keep)
        total += 1
    assert right >= 0.95 * total


def test_pages_and_odd_rows(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "url", "html")
    odd = spark.createDataFrame([(None, None, None), (-1, "u", ""), (-1, "u", ""), (-2, "u", "<p"), (-3, "u", "<div>" * 3000),
                                 (-4, "u", "<article>" + "<p>word and word</p>" * 5000)], pages.schema)
    got = {r.page_id: r for r in extract_text(pages.union(odd).withColumn("text", pages.url), train_labeller()).collect()}
    for r in pages.collect():
        article = re.search("<article>(.*)</article>", r.html, re.S)[1].replace("<br>", " ")
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", p)).split()) for p in re.split("</?p>|</?h1>", article)]
        want = "\n".join(line for line in lines if line)
        assert (got[r.page_id].text, got[r.page_id].n_chars, got[r.page_id].url) == (want, len(want), r.url)
    assert [got[i].text for i in (None, -1, -3)] == [""] * 3
    assert got[-4].text == "\n".join(["word and word"] * 5000)
    assert extract_text(odd.limit(0), train_labeller()).count() == 0
