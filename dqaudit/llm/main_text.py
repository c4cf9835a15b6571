"""The main text of web pages, by markup and by comparison with the nearest page.

A page is cut into blocks of text. Blocks inside menus, headers, footers, sidebars, notices,
adverts, forms, comments, scripts and styles are left out by their element or its class.
If the page marks its article, the blocks outside it go too, even if a wrapper's class names a sidebar
or the like; the article within the fewest such wrappers counts.

Every page is then compared with the nearest page of its host by URL path: the longest common
subsequence of their lines is the template that both were filled into, and those lines go.
Articles may share a paragraph or a heading, such as a licence or a quotation. Within a marked
article only shared lines that are nothing but links, the menus in it, are therefore template.

The nearest page is the one that shares the deepest folder of the path. Two pages with
different lines stand for each folder, so a host with very many pages needs no sorting or
pairing, and copies never leave a page without one to compare it with.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.llm.exchange import join_small
from dqaudit.sources.storage import new_run_dir, store

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that never hold main text, and those that do only inside an article.
_ASIDE = frozenset("nav footer aside form button menu dialog head".split())
_OUTSIDE = frozenset(("header",))
_MAIN = frozenset(("article", "main"))
#: Words in an element's class, id or role that mark it as something other than the article.
_ROLES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices gdpr alert popup modal newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget footer masthead comment comments disqus reply replies respond share sharing social related recommended pagination pager search login signup".split()
)
#: Class names such as has-sidebar or no-comments, which describe the layout around the article.
_LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_][\w-]*")
#: What is left out: nothing, an element for its class, or one that never holds main text.
_KEPT, _BY_CLASS, _BY_ELEMENT = range(3)
#: Elements whose start and end separate blocks.
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text belongs to the article even if all of it is linked.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6".split())

#: How a line of a page is treated: not in the text, always in it, or only if the nearest page lacks it.
_OUT, _TEXT, _OPEN = range(3)
#: Bytes of a line's digest.
_DIGEST = 8
#: Tasks that the pages of one folder are dealt out over.
_SHARES = 64


def text_blocks(page: str) -> tuple[bool, list[tuple[bool, bool, str]]]:
    """Whether a page marks its article, and its blocks of text with whether each lies in it and
    whether it is nothing but links outside paragraphs and headings.

    Blocks of elements that never hold main text are left out. Unclosed elements end with
    the one around them.
    """
    blocks: list[tuple[bool, int, bool, str]] = []
    # Element, why it is left out, whether it is in an article, elements around it left out for their class,
    # whether it is in a link outside paragraphs and headings.
    stack: list[tuple[str, int, bool, int, bool]] = []
    parts: list[str] = []
    top = ("", _KEPT, False, 0, False)
    _, out, inside, depth, linked = top
    marked, only_links = False, True
    last = 0

    def add(text: str) -> None:
        nonlocal only_links
        parts.append(text)
        only_links = only_links and (linked or text.isspace())

    def close() -> None:
        nonlocal only_links
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append((inside, depth, only_links, text))
            parts.clear()
        only_links = True

    for m in _TOKEN.finditer(page):
        if not out and m.start() > last:
            add(page[last : m.start()])
        last = m.end()
        name = m[3] and m[3].lower()
        if not name:
            continue
        if name in _BLOCK:
            close()
        elif name == "br":
            parts.append(" ")
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    if name not in _BLOCK and any(s[0] in _BLOCK for s in stack[i:]):
                        break  # an inline end tag closes nothing beyond its block
                    if any(s[1] for s in stack[i:]) or any(s[0] in _MAIN for s in stack[i:]):
                        close()
                    del stack[i:]
                    _, out, inside, depth, linked = stack[-1] if stack else top
                    break
        elif name not in _VOID and not m[4].endswith("/"):
            if name == "p" and stack and stack[-1][0] == "p":
                stack.pop()
                _, out, inside, depth, linked = stack[-1] if stack else top
            if out != _BY_ELEMENT:
                why, has_role = out, False
                if name not in ("html", "body") and m[4]:
                    labels = (_LAYOUT.sub(" ", "".join(label).lower()) for label in _LABEL.findall(m[4]))
                    has_role = not _ROLES.isdisjoint(w for label in labels for w in re.split(r"[^a-z]+", label))
                if name in _ASIDE or (name in _OUTSIDE and not inside):
                    why = _BY_ELEMENT
                elif name in _MAIN:
                    # A comment or teaser may be an article too, but says so.
                    why = _BY_CLASS if out and has_role else _KEPT
                elif has_role:
                    why = _BY_CLASS
                if why != out:
                    close()
                out = why
                depth += has_role and name not in _MAIN
                if name in _MAIN and not out:
                    inside = marked = True
            linked = linked or (name == "a" and not any(s[0] in _PROSE for s in stack))
            stack.append((name, out, inside, depth, linked))
    if not out and last < len(page):
        add(page[last:])
    close()
    least = min((d for is_in, d, _, _ in blocks if is_in), default=0)
    return marked, [(is_in and d == least, links, text) for is_in, d, links, text in blocks]


def common_lines(a: list[bytes], b: list[bytes]) -> set[int]:
    """The places in ``a`` of a longest common subsequence with ``b``."""
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    last = 0
    while last < min(len(a), len(b)) - first and a[-1 - last] == b[-1 - last]:
        last += 1
    found = {*range(first), *range(len(a) - last, len(a))}
    shared = set(a[first : len(a) - last]) & set(b[first : len(b) - last])
    x = [(i, line) for i, line in enumerate(a[first : len(a) - last], first) if line in shared]
    y = [line for line in b[first : len(b) - last] if line in shared]
    # One row of bits for each line of x: bit j is clear where y[j] makes the subsequence longer.
    places: dict[bytes, int] = {}
    for j, line in enumerate(y):
        places[line] = places.get(line, 0) | 1 << j
    every = (1 << len(y)) - 1
    rows = [every]
    for _, line in x:
        same = rows[-1] & places[line]
        rows.append(((rows[-1] + same) | (rows[-1] - same)) & every)
    i, j = len(x), len(y)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            found.add(x[i - 1][0])
            i, j = i - 1, j - 1
    return found


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text blocks of each page by its markup; ``lines`` holds a digest of every line, ``uses`` how each is treated."""
    for batch in batches:
        texts, lines, uses = [], [], []
        for page in batch.column(2).to_pylist():
            marked, blocks = text_blocks(page or "")
            use = bytes(_OPEN if not marked or (inside and links) else _TEXT if inside else _OUT for inside, links, _ in blocks)
            texts.append([text for u, (_, _, text) in zip(use, blocks) if u])
            lines.append(b"".join(hashlib.blake2b(text.encode(), digest_size=_DIGEST).digest() for _, _, text in blocks))
            uses.append(use)
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.list_(pa.string())), pa.array(lines, pa.binary()), pa.array(uses, pa.binary())]
        yield pa.record_batch(columns, names=["page_id", "url", "blocks", "lines", "uses"])


def _subtract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of the blocks that stay, for pages that lose some to the template."""
    split = lambda x: [x[i : i + _DIGEST] for i in range(0, len(x), _DIGEST)]
    for batch in batches:
        ids, kept = [], []
        for page_id, lines, uses, near in zip(*(c.to_pylist() for c in batch.columns)):
            shared = max((common_lines(split(lines), split(n)) for n in near), key=len)
            blocks = [i for i, use in enumerate(uses) if use]
            own = [k for k, i in enumerate(blocks) if uses[i] == _TEXT or i not in shared]
            if len(own) < len(blocks):
                ids.append(page_id)
                kept.append(own)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(kept, pa.list_(pa.int32()))], names=["page_id", "kept"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: its blocks in page order, joined by line breaks.

    Takes ``page_id``, ``url`` and ``html`` and doesn't look at further columns. Character
    references are decoded and white space within a block counts as one space. A page that
    is NULL, empty or without main text gives an empty text; a page without a URL, or alone
    on its host, is compared with none. All others are, whether or not they mark an article. Pages with the same lines throughout are copies,
    not a template, and keep their text. Returns ``page_id``, ``url`` and ``text``.
    """
    folder = new_run_dir(pages.sparkSession, "main-text")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    found = store(pages.mapInArrow(_extract, "page_id long, url string, blocks array<string>, lines binary, uses binary"), f"{folder}/blocks")
    open_ = found.filter("octet_length(lines) > 0 AND url IS NOT NULL").select("page_id", "url", "lines", "uses")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    path = F.split(F.regexp_replace("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*|[?#].*$", ""), "/")
    depths = F.sequence(F.lit(1), F.greatest(F.size(path) - 1, F.lit(1)))
    share = F.pmod(F.xxhash64("page_id"), F.lit(_SHARES)).alias("share")
    folders = open_.select("page_id", "lines", "uses", share, F.explode(F.transform(depths, lambda n: F.struct(n.alias("depth"), F.concat_ws("/", host, F.slice(path, 1, n)).alias("name")))).alias("folder"))
    # The ends of an order by digest: as good as drawn at random, and equal only if all pages are.
    page = F.struct(F.xxhash64("lines").alias("digest"), "lines")
    ends = folders.groupBy("folder").agg(F.min(page)["lines"].alias("low"), F.max(page)["lines"].alias("high"), F.collect_set("share").alias("shares")).filter("low <> high")
    ends = store(ends, f"{folder}/ends").withColumn("share", F.explode("shares")).drop("shares")
    others = F.filter(F.array("low", "high"), lambda x: x != F.col("lines"))
    near = join_small(folders, ends, ["folder", "share"], "inner", F.concat("low", "high")).select("page_id", "lines", "uses", "folder.depth", others.alias("near"))
    near = near.groupBy("page_id").agg(F.max(F.struct("depth", "lines", "uses", "near")).alias("n")).select("page_id", "n.lines", "n.uses", "n.near")
    kept = store(near.mapInArrow(_subtract, "page_id long, kept array<int>"), f"{folder}/kept")
    joined = join_small(found, kept, "page_id", "left")
    own = F.when(F.col("kept").isNull(), F.col("blocks")).otherwise(F.transform("kept", lambda i: F.get("blocks", i)))
    return joined.select("page_id", "url", F.array_join(own, "\n").alias("text"))
