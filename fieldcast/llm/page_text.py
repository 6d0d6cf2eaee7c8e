"""Main text of web pages by site style trees.

The element trees of all pages of a host are merged by path (tag, class and id of every
element down to a block).  A path's importance is the entropy, in bits, of what pages show
there: of its texts (content) or of the elements below it (presentation), whichever is greater.
The bound is a fixed number of bits, so a path with a few equally common texts is kept however many pages
a host has.  Branches that look and read alike on nearly every page are dropped, and so is a text that most pages of
the host repeat at one path.  Both are judged over different surroundings, so that copies of a
page don't make its article look like a notice.  A path seen once tells nothing and stays.

Where a page declares a role, the role decides: menus, footers, sidebars and forms are never
text, nor are adverts and comments in an article that are named so, and if there is an ``article`` or ``main``, only that
is, whatever other pages repeat.  Other names of classes and ids decide nothing, since a word in
them can mean anything; parts of an article that sound like a notice or menu are judged as above.  Null and
empty pages give an empty text; broken markup is read as a browser would, as far as it goes.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.llm.batches import add_columns, map_texts
from fieldcast.llm.storage import broadcast_if_light, stored

IMPORTANCE = 0.9  # bits; lower branches go
REPEATED = 0.6  # share of a host's pages that makes a text a notice, if it is seen three times

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe", "xmp")}
_NEVER = set("head nav footer aside form button select template dialog menu svg object canvas".split())
_MAIN = {"article", "main"}
_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
# Whole classes or ids of adverts and of reader comments.
_NOT_TEXT = re.compile("ads?|adverts?|advertisement|advertising|adsense|adsbygoogle|sponsored|disqus(?:_thread)?|replies|respond|"
                       "(?:(?:user|reader|post|article)[-_]?)?comments?(?:[-_]?(?:list|area|section|thread|wrap|wrapper|container|box|form))?")
_SUSPECT = set("""
ad ads adsense advert advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation
breadcrumb breadcrumbs sidebar footer cookie cookies consent notice popup modal overlay newsletter subscribe
signup login search share sharing social related recommended pagination pager widget
""".split())
_HEADING = {"header", "h1"}
# An open element ends when one of its kind begins, unless one of these stands between.
_ENDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
         "option": {"select"}}


def _hash(*values) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, values)).encode(), 7) - (1 << 63)


def _state(tag: str, attributes: str, above: int) -> tuple[str, int]:
    """Style of an element, and whether text in it is never (-1), maybe (0), likely (1) or surely (2) main text."""
    names = {k.lower(): v.strip("\"'").lower() for k, v in _NAMES.findall(attributes)}
    style = ".".join([tag, *(re.sub(r"[0-9]+", "0", names[k]) for k in ("class", "id") if k in names)])
    own = {w for k in ("class", "id") if k in names for w in names[k].split()}
    if above < 0 or tag in _NEVER or names.get("role") in _ROLES or above > 0 and tag not in _MAIN and any(map(_NOT_TEXT.fullmatch, own)):
        return style, -1
    if tag == "header" and above == 0:
        return style, -1
    if tag in _MAIN or names.get("role") == "main" or above > 0 and tag in _HEADING:
        return style, 2
    suspect = above > 0 and _SUSPECT & {w for name in own for w in re.split(r"[^a-z]+", name)}
    return style, 1 if suspect else above


def blocks(page: str) -> list[tuple[str, str]]:
    """(path, text) of the blocks that may be main text, in page order, with single blanks."""
    return [(path, text) for path, text, _ in _blocks(page)]


def _blocks(page: str) -> list[tuple[str, str, bool]]:
    """The same, and whether a block is surely main text."""
    stack: list[tuple[str, str, int]] = [("", "", 0)]  # tag, path, state
    found: list[tuple[str, str, int]] = []
    words: list[str] = []

    def end_block() -> None:
        if words:
            if text := " ".join(html.unescape("".join(words)).split()):
                found.append((next(s[1] for s in reversed(stack) if s[0] not in _INLINE), text, stack[-1][2]))
            words.clear()

    def close(depth: int) -> None:
        if any(s[0] not in _INLINE for s in stack[depth:]):
            end_block()
        del stack[depth:]

    at = 0
    while m := _TAG.search(page, at):
        if stack[-1][2] >= 0:
            words.append(page[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
        elif tag in _RAW:
            ended = _RAW[tag].search(page, at)
            at = ended.end() if ended else len(page)
        elif tag in _VOID:
            if tag == "br":
                words.append("\n")
            elif tag == "hr":
                end_block()
        else:
            if tag in _ENDS or tag not in _INLINE:
                stop = _ENDS.get(tag, {"button", "td", "th", "table", "object"})
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == ("p" if tag not in _ENDS else tag) or tag in ("dt", "dd") and stack[i][0] in ("dt", "dd"):
                        close(i)
                        break
                    if stack[i][0] in stop:
                        break
                end_block()
            style, state = _state(tag, m[3], stack[-1][2])
            stack.append((tag, f"{stack[-1][1]}/{style}" if tag not in _INLINE else stack[-1][1], state))
    if stack[-1][2] >= 0:
        words.append(page[at:])
    end_block()
    sure = any(s > 0 for _, _, s in found)
    return [(path, text, s == 2) for path, text, s in found if s > 0 or not sure and s == 0]


def _host() -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^\s*(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def unimportant_nodes(pages: DataFrame, page: str = "html") -> DataFrame:
    """Per ``host``, the hashes ``dropped`` of paths and of texts at a path that aren't main text."""

    def make():
        def work(part: pa.RecordBatch) -> dict:
            out: dict[str, list] = {k: [] for k in ("host", "path", "kind", "value", "around")}
            for host, source in zip(part.column("host").to_pylist(), part.column(page).to_pylist()):
                found = _blocks(source) if source else []
                whole = _hash(*(t for _, t, _ in found))
                rows = {(_hash(""), 0, whole, whole)}  # stands for the page itself
                for i, (path, text, sure) in enumerate(found):
                    if not sure:
                        around = _hash(*(t for _, t, _ in found[max(0, i - 1) : i]), "|", *(t for _, t, _ in found[i + 1 : i + 2]))
                        rows.add((_hash(path), 1, _hash(path, text), around))
                for path in {p for p, _, sure in found if not sure}:
                    shape = _hash(*(p for p, _, _ in found if p == path or p.startswith(f"{path}/")))
                    rows.add((_hash(path), 2, shape, whole))
                for row in rows:
                    for k, v in zip(out, (host, *row)):
                        out[k].append(v)
            return out

        return work

    rows = map_texts(pages.select(_host().alias("host"), page), page, make,
                     "host string, path bigint, kind int, value bigint, around bigint")
    values = stored(rows.distinct().groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n")), "style-tree")
    total = F.sum("n")
    entropy = F.log2(total) - F.sum(F.col("n") * F.log2("n")) / total
    nodes = (values.where("kind > 0").groupBy("host", "path", "kind").agg(entropy.alias("importance"), total.alias("n"))
             .groupBy("host", "path").agg(F.max("importance").alias("importance"), F.max("n").alias("n")))
    alike = nodes.where((F.col("n") > 1) & (F.col("importance") < IMPORTANCE)).select("host", F.col("path").alias("node"))
    seen = values.where("kind = 0").groupBy("host").agg(F.sum("n").alias("pages"))
    notices = (values.where((F.col("kind") == 1) & (F.col("n") >= 3)).join(seen, "host")
               .where(F.col("n") >= REPEATED * F.col("pages")).select("host", F.col("value").alias("node")))
    return alike.union(notices).groupBy("host").agg(F.collect_set("node").alias("dropped"))


def add_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text``, the blocks of the page's main text joined by blanks.  ``pages`` needs a column ``url``."""
    low = broadcast_if_light(stored(unimportant_nodes(pages, page), "style-tree"), "dropped")
    hosted = pages.withColumn("__host", _host())
    rows = hosted.join(low.withColumnRenamed("host", "__host").withColumnRenamed("dropped", "__dropped"), "__host", "left")

    def make():
        def work(part: pa.RecordBatch) -> dict:
            out = []
            for source, dropped in zip(part.column(page).to_pylist(), part.column("__dropped").to_pylist()):
                found = _blocks(source) if source else []
                if dropped:
                    low = set(dropped)
                    found = [x for x in found if x[2] or _hash(x[0]) not in low and _hash(*x[:2]) not in low]
                out.append(" ".join(t for _, t, _ in found))
            return {"text": out}

        return work

    return add_columns(rows, page, make, "text string").drop("__host", "__dropped")
