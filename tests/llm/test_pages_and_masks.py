"""Main texts of varied page forms, and masking of documents with clashing column names.

All pages and credentials in this file are made up for the tests.
"""

from __future__ import annotations

import pytest

from subscope.llm.html_text import main_text
from subscope.llm.secrets import mask_secrets

STORY = ["The river rose again, slowly, on Monday.", "By noon, the lower road was closed; nobody was hurt.",
         "Officials said that the water would fall, at last, by the weekend."]
BODY = "".join(f"<p>{line}</p>" for line in STORY)
MENU = "<nav><ul><li><a>Home</a><li><a>News</a></ul></nav>"
COMMENTS = "<section class='comments'><div><p>Thanks, a very good read, really!</p></div></section>"

PAGES = {
    "plain": f"<html><head><title>t</title></head><body>{MENU}<article>{BODY}</article><footer>Us, 2025.</footer></body></html>",
    "head never closed": f"<html><head><title>t</title><meta charset=utf-8><style>p {{}}</style><body>{MENU}<article>{BODY}</article>",
    "neither head nor body closed": f"<head><title>t</title><link rel=x>{MENU}<div id=story>{BODY}</div>",
    "layout with a sidebar": f"<body class='page has-sidebar'><div class='wrap has-sidebar'>{MENU}<main>{BODY}</main>"
                             "<div class='sidebar'><p>Read this, too.</p></div></div>",
    "layout without comments": f"<body><div class='no-comments'>{MENU}<div class='text'>{BODY}</div></div>",
    "frame named after its sidebar": f"<body><div class='sidebar-right'><div class='text'>{BODY}</div></div>",
    "main inside a frame with a telling name": f"<body><div id='banner-page'><main>{BODY}</main><div class='ad'>Buy now, buy!</div></div>",
    "comments": f"<body><article>{BODY}{COMMENTS}</article>",
    "cookie notice and form": f"<body><div class='cookie-notice'><p>We use cookies, sorry.</p></div><article>{BODY}"
                              "<form><p>Your mail, please.</p></form></article>",
}


@pytest.mark.parametrize("name", PAGES)
def test_articles_of_varied_pages(name):
    assert main_text(PAGES[name]) == "\n".join(STORY)


def test_masking_accepts_any_column_names(spark):
    docs = spark.createDataFrame(
        [(1, "password: hunter22 end", "s", 22, "a", "b", "c", "d"), (1, "nothing", "s", 7, "a", None, "c", "d"),
         (None, "token=abcdefgh", None, 14, "e", "f", "g", "h"), (2, None, None, None, None, None, None, None)],
        "doc_id long, text string, source string, n_chars int, secrets string, _row string, id string, doc string")
    masked = mask_secrets(docs)
    assert masked.schema.names == docs.schema.names
    assert {tuple(r) for r in masked.collect()} == {
        (1, "<secret> end", "s", 12, "a", "b", "c", "d"), (1, "nothing", "s", 7, "a", None, "c", "d"),
        (None, "<secret>", None, 8, "e", "f", "g", "h"), (2, None, None, None, None, None, None, None)}
