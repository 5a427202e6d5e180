import os
import random

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from sitevec.llm import byte_bpe, line_labels, quality
from sitevec.llm.main_text import main_text, page_texts
from tests.llm.helpers import documents, odd_rows, prose, row


def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    letters = "abcdeinorst  \n\t'.!!@0½٣_é漢😀  \x1c\0"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices(["ing", "the", "tion", "er", "aaa", " ", "ization"], k=12)) for _ in range(3000)]
    texts += ["<|endoftext|>", "a <|endoftext|> b", " a  b ", "\n x", "x\n y"]
    rows = [row(i, t) for i, t in enumerate(texts)] + odd_rows()
    got = byte_bpe.encoded(documents(spark, rows), path).collect()
    want = {}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.setdefault(doc_id, set()).add((np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    assert len(got) == len(rows)
    assert all((bytes(r.ids), r.decoded) in want[r.doc_id] for r in got)


def labelled(spark):
    """Made-up good prose, and made-up junk whose words end in symbols."""
    rng = random.Random(2)
    rows = [row(i, prose(rng, 120) if i % 3 else " ".join(w + "$%&" for w in prose(rng, 120).split())) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    return documents(spark, rows + odd_rows()), labels


def test_quality_scores_of_held_out_documents(spark):
    docs, labels = labelled(spark)
    got = quality.quality_scores(docs, labels).toPandas()
    assert len(got) == 309 and got.score.between(0, 1).all()
    known = got[got.doc_id < 300]
    assert known.held_out.sum() > 30
    assert (known.predicted == (known.doc_id % 3 > 0)).mean() > 0.98
    assert quality.accepted(docs, labels).columns == docs.columns
    assert (quality.quality_scores(docs, labels.limit(0)).toPandas().predicted == 1).all()
    assert quality.quality_scores(docs.limit(0), labels).count() == 0


def plain_repeated(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_line_rules(spark):
    docs, labels = labelled(spark)
    got = line_labels.line_rules(docs, line_labels.learn(docs, labels)).toPandas()
    known = got[got.doc_id < 300]
    assert (known.kept == (known.doc_id % 3 > 0)).mean() > 0.98
    rng = random.Random(4)
    for _ in range(100):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 30))]
        text = "\n".join(" ".join(words[i : i + 3]) for i in range(0, len(words), 3)) + "|"
        n, chars, symbols, lines, again = line_labels.base_numbers(text)
        split = [x for x in text.split("\n") if x.split()]
        assert (n, chars, symbols) == (len(text.split()), len("".join(text.split())), 1)
        assert lines == len(split) - len(set(split)) and again == plain_repeated(text.split())
    assert not got[got.doc_id.isin([9001, 9002, 9003])].kept.any()


def test_lines_are_labelled_and_not_texts(spark):
    """Made-up texts: good ones are prose, bad ones symbols, and some hold both."""
    rng = random.Random(12)
    junk = lambda n: "\n".join("".join(rng.choice("#*$%&|<> AB19") for _ in range(60)) for _ in range(n))
    rows, labels = [], []
    for i in range(200):
        good = i % 2 == 0
        own, other = (prose(rng, 120), junk(2)) if good else (junk(10), prose(rng, 24))
        rows.append(row(i, f"{own}\n{other}" if i % 4 < 2 else own))
        labels.append((i, int(good)))
    model = line_labels.learn(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert model.content_share(prose(rng, 200)) > 0.9 and model.content_share(junk(10)) < 0.1
    for _ in range(10):
        half = prose(rng, 120)
        assert 0.3 < model.content_share(f"{half}\n{junk(len(half) // 60)}") < 0.7


def test_best_line_labels_equal_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(50):
        model = line_labels.LineModel(rng.normal(size=(2, 9)), rng.normal(size=(2, 2)))
        rows = rng.normal(size=(int(rng.integers(1, 7)), 9))
        emitted = rows @ model.emission.T
        paths = [[n >> t & 1 for t in range(len(rows))] for n in range(2 ** len(rows))]
        value = [sum(emitted[t, x] for t, x in enumerate(p)) + sum(model.moves[a, b] for a, b in zip(p, p[1:])) for p in paths]
        assert model.decode(rows).tolist() == paths[int(np.argmax(value))]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="ad">Buy now.</div><article><h1>News &amp; more</h1><p>First
  line<br>goes <b>on</b>.<p>Ok.<script>var a="</p>";</script><aside>See also</aside><p>End.</p>
<div id="comments"><p>I like it.</p></div></article><form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "News & more\nFirst line goes on.\nOk.\nEnd."
    long = "This is the text that was in the page and it is about what they did with all of their time. " * 3
    plain = f"<body><div><a href=/a>one</a> <a href=/b>two</a></div><p>{long}</p><p>Short.</p><p>{long}</p><div>(c) 2020</div>"
    assert main_text(plain) == "\n".join([long.strip(), "Short.", long.strip()])
    assert main_text(None) == main_text("") == main_text("<script>x") == ""


def test_main_text_of_untidy_pages():
    long = "This is what it was like when we had the first of them, and it will be so for you and me. " * 3
    text = long.strip()
    assert main_text(f"<html><head><title>x</title><body><article><p>{long}</p></article>") == text
    assert main_text(f"<title>x</title><article><p>{long}<svg/></p><p>{long}</p></article>") == f"{text}\n{text}"
    linked = "See <a href=x>the linked report here</a> for more."
    page = f"<article><h1><a href=x>Headline</a></h1><p>{long}</p><p>{linked}</p><p>{long}</p></article>"
    assert main_text(page) == f"Headline\n{text}\nSee the linked report here for more.\n{text}"
    for name in ("site-footer", "sidebar-right", "cookie-banner", "comment-list", "top_nav"):
        assert main_text(f"<div class='{name}'><p>{long}</p></div><article><p>{long}</p></article>") == text
    assert main_text(f"<div class='page no-sidebar'><p>{long}</p></div><div class=x-ads>{long}</div><p>{long}</p>") == f"{text}\n{text}"
    chinese = "我们在这里的工作是为了让更多的人了解这个城市的历史和文化，也是为了他们的生活。" * 2
    assert main_text(f"<body><div><p>{chinese}</p></div><p>版权所有</p>") == chinese


def test_main_text_inside_marked_wrappers():
    long = "This is the text that was in the page and it is about what they did with all of their time. " * 3
    article = f"<nav><a href=/>Home</a></nav><article><p>{long}</p><div id=comments><p>I like it.</p></div></article>"
    for wrapper in ("<div class='content has-sidebar'>", "<div class=no-sidebar>", "<form>", "<div class=sidebar>"):
        assert main_text(wrapper + article) == main_text(f"{wrapper}<p>{long}</p>") == long.strip()
    assert main_text(f"<aside><article>{long}</article></aside><main>{long * 2}</main>") == (long * 2).strip()


def test_link_lists_inside_an_article_are_left_out():
    long = "This is the text that was in the page and it is about what they did with all of their time. " * 3
    links = "<ul><li><a href=/a>Ten more pages</a><li><a href=/b>Another page of ours</a></ul>"
    page = f"<main><h1>Title</h1><p>{long}</p>{links}<p>Tags</p>{links}</main>"
    assert main_text(page) == "Title\n" + long.strip()
    foreign = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. " * 4
    assert main_text(f"<nav><a href=/>x</a></nav><article><p>{foreign}</p>{links}</article>") == foreign.strip()


def test_pages_keep_a_row_each(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (None, None, None, "x")], "page_id long, url string, html string, text string")
    got = page_texts(pages).toPandas()
    assert sorted(got.n_chars) == [0, len(main_text(PAGE)), len(main_text(PAGE))]
    assert isinstance(got, pd.DataFrame) and page_texts(pages.limit(0)).count() == 0
