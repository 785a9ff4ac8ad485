"""The main text of web pages, by wrappers learned from pages of the same host.

A page is read as a stream of text slots, each with the block elements around
it. Slots that follow each other with the same surroundings are one repeated
group. The streams of a host's pages are aligned one after the other into one
wrapper, a regular expression without unions: what only some pages have becomes
an optional group, what repeats a repeated one. For each position the wrapper
keeps how much text it holds, how much of that is links, and which texts most
pages repeat there. Each page is then matched against the wrapper, and its
article is what varies, inside its article element if it has one.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telecast.llm.common import stored
from telecast.session import read_table

#: Comment, element whose content is no text, button, tag, declaration, text, or a lone "<".
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|canvas|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<button\b[^>]*>(?:(?!<button\b).)*?</button\s*>"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>|<[!?/][^>]*>?|[^<]+|<""",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that start a new block of text.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header
    hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
#: Elements that end when another block starts, or when one of their own kind does.
ENDED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6 dt".split())
ENDED_BY_SAME = frozenset("li dd option tr td th".split())
EMPTY = frozenset("hr".split())
BREAKS = frozenset("br img wbr input".split())
#: Elements, and words in class, id or role, that never hold the article.
SURROUNDINGS = frozenset("nav footer aside form menu dialog head option".split())
SURROUNDING_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|modal|nav|navbar|navigation|newsletter|notices?|popup"
    r"|promo|replies|sidebar|signup|sponsored|sponsor|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Words that an article may use for parts of its own, such as related work or a share price.
DOUBTFUL_NAME = re.compile(r"(?:^|[\s_-])(?:login|menu|related|search|share|sharing|social|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that hold a part of the page; what stands in one belongs together.
PARTS = frozenset("article main section div".split())
ARTICLE = re.compile(r"^(?:article|main)\b|[.\s](?:article|main|article-?body|post-?content|entry-?content|main-?content)(?:$|\s)", re.IGNORECASE)
#: Elements whose names say what the page has, not what the element is for.
WHOLE_PAGE = frozenset("html body".split())
#: Texts counted at each position. One on more than a 256th of the blocks there is never lost from the count.
COUNTED_TEXTS = 256
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)


def slots(page: str) -> Iterator[tuple[str, str, int, int]]:
    """Surroundings, text, characters inside links and number of the part (0: none) of every block of text with any, in page order."""
    open_blocks: list[tuple[str, str, int]] = []
    parts = 0
    text: list[str] = []
    linked, in_link = 0, False

    def block() -> tuple[str, str, int, int] | None:
        words = " ".join(html.unescape("".join(text)).split())
        if not words:
            return None
        return "/".join(b[1] for b in open_blocks), words, linked, open_blocks[-1][2] if open_blocks else 0

    for token in TOKEN.finditer(page):
        name = (token[3] or "").lower()
        if not name:
            if token[0][0] != "<" or len(token[0]) == 1:
                text.append(token[0])
                linked += len(token[0]) * in_link
        elif name == "a":
            in_link = not token[2]
        elif name in BREAKS:
            text.append(" ")
        elif name in BLOCKS:
            if found := block():
                yield found
            text, linked = [], 0
            names = [b[0] for b in open_blocks]
            if token[2]:
                if name in names:
                    del open_blocks[len(names) - 1 - names[::-1].index(name) :]
            elif name not in EMPTY:
                while open_blocks and (open_blocks[-1][0] in ENDED_BY_BLOCK or open_blocks[-1][0] == name in ENDED_BY_SAME):
                    open_blocks.pop()
                labels = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(token[4])) if token[4] else ""
                parts += name in PARTS
                part = parts if name in PARTS else open_blocks[-1][2] if open_blocks else 0
                open_blocks.append((name, f"{name}.{labels.replace('/', ' ')}" if labels else name, part))
    if found := block():
        yield found


def folded(names: list[str]) -> list[tuple[tuple[str, ...], bool, int]]:
    """The stream with neighbouring repeats of one to three slots folded into groups: names, whether it repeats, and slots covered."""
    items = [((n,), False, 1) for n in names]
    for width in (1, 2, 3):
        out: list[tuple[tuple[str, ...], bool, int]] = []
        i = 0
        while i < len(items):
            group = items[i : i + width]
            end = i + width
            while len(group) == width and [g[0] for g in items[end : end + width]] == [g[0] for g in group]:
                end += width
            if end > i + width:
                out.append((tuple(n for g in group for n in g[0]), True, sum(g[2] for g in items[i:end])))
                i = end
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def digest(text: str) -> str:
    return f"{crc32(text.encode(errors='replace')):x}"


class Wrapper:
    """`items`: groups of slots in order, each with its flags (repeated, optional) and facts.

    The facts tell for each slot of the group on how many pages it is, its
    characters, those inside links, and the pages of its most common texts.
    """

    def __init__(self, items: list | None = None, pages: int = 0):
        self.items, self.pages = items or [], pages

    @classmethod
    def of_page(cls, page: str) -> Wrapper:
        found = list(slots(page))
        rest, items = iter(found), []
        for group, repeated, covered in folded([f[0] for f in found]):
            facts: dict[str, list] = {}
            for name, text, linked, _ in islice(rest, covered):
                fact = facts.setdefault(name, [1, 0, 0, {}])
                fact[1] += len(text)
                fact[2] += linked
                fact[3][digest(text)] = 1
            items.append([group, repeated, False, facts])
        return cls(items, 1)

    def align(self, other: Wrapper) -> Wrapper:
        """One wrapper for the pages of both, which are used up."""
        if not self.pages or not other.pages:
            return self if self.pages else other
        mine, theirs = [i[0] for i in self.items], [i[0] for i in other.items]
        if mine == theirs:
            items = [joined(a, b) for a, b in zip(self.items, other.items)]
        else:
            items = []
            for same, a, b, c, d in SequenceMatcher(None, mine, theirs, autojunk=False).get_opcodes():
                if same == "equal":
                    items += [joined(x, y) for x, y in zip(self.items[a:b], other.items[c:d])]
                    continue
                optional: dict[tuple, list] = {}
                for item in self.items[a:b] + other.items[c:d]:
                    item[2] = True
                    optional[item[0]] = joined(optional[item[0]], item) if item[0] in optional else item
                items += optional.values()
        return Wrapper(items, self.pages + other.pages)

    def settled(self) -> Wrapper:
        """The wrapper with only those texts that three or more pages, and half of those with the slot, have at a position."""
        for *_, facts in self.items:
            for fact in facts.values():
                fact[3] = {text: n for text, n in fact[3].items() if n >= 3 and n * 2 >= fact[0]}
        return self

    def matched(self, groups: tuple[tuple[str, ...], ...]) -> list[dict]:
        """The facts of the position that each group of a page has in the wrapper."""
        mine = [i[0] for i in self.items]
        anywhere = {group: item[3] for group, item in zip(reversed(mine), reversed(self.items))}
        out: list[dict] = []
        for same, a, b, c, d in SequenceMatcher(None, mine, groups, autojunk=False).get_opcodes():
            if same == "equal":
                out += [item[3] for item in self.items[a:b]]
            else:
                here = {item[0]: item[3] for item in self.items[a:b]}
                out += [here.get(group) or anywhere.get(group, {}) for group in groups[c:d]]
        return out

    def article(self, page: str, known: dict) -> list[str]:
        """The blocks of the page's article: what varies in its article element, or on the page if it has none.

        Text that most pages repeat counts if anything else in its part of the
        page varies. If nothing varies at all, all of it counts. `known` keeps
        matches for pages built alike.
        """
        found = list(slots(page))
        folds = folded([f[0] for f in found])
        groups = tuple(f[0] for f in folds)
        if groups not in known:
            known[groups] = self.matched(groups)
        rest, free = iter(found), []
        for (_, _, covered), facts in zip(folds, known[groups]):
            for name, text, _, part in islice(rest, covered):
                if not is_surrounding(name):
                    _, size, linked, fixed = facts.get(name, (0, 0, 0, ()))
                    inside, varies, plain = in_article(name), digest(text) not in fixed, linked * 2 <= size
                    if not is_doubtful(name) or inside and varies and plain:
                        free.append((text, part, inside, varies, plain))
        article = [(text, part, varies) for text, part, inside, varies, _ in free if inside]
        chosen = article or [(text, part, varies and plain) for text, part, _, varies, plain in free]
        alive = {part for _, part, varies in chosen if varies and part}
        return [text for text, part, varies in chosen if varies or part in alive] or [text for text, *_ in chosen]

    def dumps(self) -> str:
        return json.dumps([self.items, self.pages], separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> Wrapper:
        items, pages = json.loads(text)
        return cls([[tuple(group), *rest] for group, *rest in items], pages)


def joined(item: list, other: list) -> list:
    """The first item with the flags and facts of both."""
    item[1], item[2] = item[1] or other[1], item[2] or other[2]
    for name, (pages, size, linked, texts) in other[3].items():
        fact = item[3].setdefault(name, [0, 0, 0, {}])
        fact[0] += pages
        fact[1] += size
        fact[2] += linked
        for text, n in texts.items():
            fact[3][text] = fact[3].get(text, 0) + n
        if len(fact[3]) > 2 * COUNTED_TEXTS:
            least = sorted(fact[3].values(), reverse=True)[COUNTED_TEXTS]
            fact[3] = {text: n - least for text, n in fact[3].items() if n > least}
    return item


def is_article(part: str) -> bool:
    return part.partition(".")[0] not in WHOLE_PAGE and bool(ARTICLE.search(part))


@lru_cache(maxsize=1 << 14)
def in_article(name: str) -> bool:
    return any(map(is_article, name.split("/")))


@lru_cache(maxsize=1 << 14)
def is_surrounding(name: str) -> bool:
    """Whether a slot lies in a menu, footer, form, advert or the like. A header counts unless it is an article's own."""
    inside = False
    for part in name.split("/"):
        element, _, labels = part.partition(".")
        named = element not in WHOLE_PAGE and element not in ("main", "article") and SURROUNDING_NAME.search(labels)
        if element in SURROUNDINGS or named or element == "header" and not inside:
            return True
        inside = inside or is_article(part)
    return False


@lru_cache(maxsize=1 << 14)
def is_doubtful(name: str) -> bool:
    """Whether a slot's surroundings have a name that only the wrapper can confirm: if the text there is fixed or mostly links, it is no article."""
    parts = (part.partition(".") for part in name.split("/"))
    return any(labels and element not in WHOLE_PAGE and element not in ("main", "article") and DOUBTFUL_NAME.search(labels) for element, _, labels in parts)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host (columns host, wrapper) from columns host and html of all pages.

    Each partition aligns its own pages first. The partial wrappers of a host
    meet in 64 groups and only then in one, so a host with very many pages
    does not gather them in one task.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                wrapper = Wrapper.of_page(page.as_py())
                known[host] = known[host].align(wrapper) if host in known else wrapper
        yield pa.RecordBatch.from_pydict({"host": pa.array(known, pa.string()), "wrapper": pa.array([w.dumps() for w in known.values()], pa.string())})

    def merged(rows: pd.DataFrame) -> Wrapper:
        whole = Wrapper()
        for text in sorted(rows["wrapper"]):
            whole = whole.align(Wrapper.loads(text))
        return whole

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [merged(rows).dumps()]})

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [merged(rows).settled().dumps()]})

    partial = pages.select("host", "html").mapInArrow(align, "host string, wrapper string")
    grouped = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(merge, "host string, wrapper string")
    return grouped.groupBy("host").applyInPandas(settle, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns plus `text`, the article of each page, one line per block; empty if there is none.

    Takes url and html. Null html counts as empty; pages with a null or odd url
    count as one host. An input column named text is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    hosted = pages.drop("text").select(F.struct([c for c in pages.columns if c != "text"]).alias("page"), host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    wrappers = stored(host_wrappers(hosted), "wrappers")

    @F.pandas_udf("string")
    def article(html_texts: pd.Series, wrapper: pd.Series) -> pd.Series:
        wrappers = {w: (Wrapper.loads(w), {}) for w in wrapper.unique()}
        return pd.Series(["\n".join(wrappers[w][0].article(page, wrappers[w][1])) for page, w in zip(html_texts, wrapper)])

    return hosted.join(wrappers, "host").select("page.*", article("html", "wrapper").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
