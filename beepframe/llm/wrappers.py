"""Main text of web pages, by wrappers inferred from pages of the same host.

A wrapper is a union-free regular expression over page elements: a sequence of
elements in which some are optional and some repeat, with slots for text. It
starts as one page and is aligned with the next ones; what only one side has
becomes optional, equal neighbours become a repeated group, and text that differs
becomes a slot. Aligned over all pages of a host, it tells the text of the
template from the text of the pages, and gives one keep-or-drop rule for each
place in the template.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import read_table
from beepframe.session import checkpointed

# Elements whose content isn't page text, elements that hold others, and those that end a block.
HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object", "select", "option"}
CONTAINERS = set(
    "html head body article main section div nav header footer aside form ul ol dl menu table figure blockquote dialog details fieldset button".split()
)
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr address figcaption caption summary legend label".split())
#: Elements, and words in an element's class, id or role, that mark everything but the article.
ASIDE = set("head nav header footer aside form menu dialog button".split())
ASIDE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies
    disclaimer discussion disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notification pagination
    popup promo promoted promotion related reply replies respond search share sharing sidebar signup skyscraper social sponsor sponsored
    subscribe subscription toolbar widget""".split()
)
#: In an article, a class is only one of the above if all else in it is a word of layouts: "share-buttons", not "share-of-market".
LAYOUT_WORDS = set(
    """area articles bar block body bottom box button buttons container content count entry group icon icons inner item items left link links
    list outer panel post posts right row section site slot stories text thread title top wrap wrapper""".split()
)
MAIN_WORDS = set("article main story post entry articlebody".split())
TITLES = {f"h{n}#" for n in range(1, 7)}
#: Kinds of places: in an article element, in main outside it, in a container with a main word, in one of these
#: below what looks like a side element, in such a side element, in no special one, and in menus and the like.
ARTICLE, MAIN, NAMED, HELD, SIDE, PAGE, NONE = "article", "main", "named", "held", "side", "page", ""
#: Marks a kind of places in which only headings count: an article's header.
HEADINGS = "headings of "
#: Elements nested deeper than this count as neighbours, and longer sequences keep one group for each name.
DEPTH, SEQUENCE = 150, 300
#: Tasks whose partial wrappers are aligned together first.
NEAR_TASKS = 256

# Quotes only matter after "=". What is never closed ends with the page, so no search starts over.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for name in HIDDEN}
_NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Part:
    """An element of a wrapper. A slot knows the texts (by hash) that all its pages have, and whether they have others."""

    name: str
    slot: bool = False
    common: frozenset[int] = frozenset()
    varied: bool = False
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    parts: list[Part] = field(default_factory=list)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"))


def _name(tag: str, attributes: str) -> str:
    """An element's name with its class, id and role; numbers in them don't count."""
    named = " ".join(a or b or c for _, a, b, c in _NAMED.findall(attributes)).lower() if attributes else ""
    return f"{tag} {' '.join(re.sub(r'[0-9]+', '0', named).split())}".strip()


def read_page(page: str) -> tuple[Part, list[tuple[str, str]]]:
    """A page as a tree of elements and text slots, and its blocks of text with their places, in page order.

    White space in a block is one blank, also where an element such as ``br`` stands.
    Unclosed elements end with the one around them.
    """
    root = Part("")
    open_, places, blocks, text, tag = [root], [""], [], [], ""
    count, ignored, known = Counter(), Counter(), {}

    def end_block() -> None:
        if text and (whole := " ".join(entities.unescape("".join(text)).split())):
            name = f"{tag}#"
            open_[-1].parts.append(Part(name, slot=True, common=frozenset([_hash(whole)])))
            place = places[-1] + name
            blocks.append((known.setdefault(place, place), whole))
        text.clear()

    def close(size: int) -> None:
        for p in open_[size:]:
            count[p.name.split(" ")[0]] -= 1
        del open_[size:], places[size:]

    at = 0
    while m := _TAG.search(page, at):
        closing, name = m[1], (m[2] or "").lower()
        text.append(page[at : m.start()])
        at = m.end()
        if not name:
            continue
        if name in HIDDEN:
            if not closing and not m[3].endswith("/"):
                end = _ENDS[name].search(page, at)  # what looks like a tag in a script is none
                at = end.end() if end else len(page)
            continue
        if name not in BLOCKS:
            if name in ("br", "img", "wbr", "input"):
                text.append(" ")
            continue
        end_block()
        tag = "" if closing or name in CONTAINERS else name
        if name not in CONTAINERS:
            continue
        if not closing:
            if name == "body":
                close(1)  # a head left open ends here
            if len(open_) > DEPTH:
                ignored[name] += 1
                continue
            open_.append(Part(_name(name, m[3])))
            open_[-2].parts.append(open_[-1])
            places.append(f"{places[-1]}{open_[-1].name}>")
            count[name] += 1
        elif ignored[name]:
            ignored[name] -= 1
        elif count[name]:
            close(max(i for i in range(len(open_) - 1, 0, -1) if open_[i].name.split(" ")[0] == name))
    text.append(page[at:])
    end_block()
    return root, blocks


def _repeated(group: list[Part]) -> Part:
    """Equal neighbours as one repeated group."""
    if len(group) == 1:
        return group[0]
    if group[0].slot:
        return Part(group[0].name, True, frozenset().union(*(p.common for p in group)), any(p.varied for p in group), repeated=True)
    while len(group) > 1:  # in pairs, so that long groups don't grow one by one
        group = [align(a, b, same_page=True) for a, b in zip(group[::2], group[1::2])] + group[len(group) & ~1 :]
    group[0].repeated = True
    return group[0]


def fold(part: Part) -> Part:
    """Join equal neighbours into repeated groups, from the inside out."""
    parts = [fold(p) for p in part.parts]
    part.parts = [_repeated(list(group)) for _, group in groupby(parts, key=lambda p: p.name)]
    if len(part.parts) > SEQUENCE:
        by_name: dict[str, list[Part]] = {}
        for p in part.parts:
            by_name.setdefault(p.name, []).append(p)
        part.parts = [_repeated(group) for group in by_name.values()]
    return part


def align(a: Part, b: Part, same_page: bool = False) -> Part:
    """The wrapper that matches what either of two wrappers with the same name matches."""
    common = a.common | b.common if same_page else a.common & b.common
    varied = a.varied or b.varied or not same_page and a.common != b.common
    pages = a.pages if same_page else a.pages + b.pages
    out = Part(a.name, a.slot, common, varied, pages, a.optional or b.optional, a.repeated or b.repeated)
    x, y = [p.name for p in a.parts], [p.name for p in b.parts]
    if x == y:
        out.parts = [align(p, q, same_page) for p, q in zip(a.parts, b.parts)]
        return out
    for kind, i, i_end, j, j_end in SequenceMatcher(None, x, y, autojunk=False).get_opcodes():
        if kind == "equal":
            out.parts += [align(p, q, same_page) for p, q in zip(a.parts[i:i_end], b.parts[j:j_end])]
        else:
            for p in [*a.parts[i:i_end], *b.parts[j:j_end]]:
                p.optional = True
                out.parts.append(p)
    return out


def expression(part: Part) -> str:
    """The wrapper as text: ``?`` marks optional parts, ``+`` repeated ones and ``*`` both; SAME is text that never varies."""
    inner = ("TEXT" if part.varied else "SAME") if part.slot else " ".join(map(expression, part.parts))
    return f"<{part.name}>({inner})" + ("*" if part.optional and part.repeated else "?" if part.optional else "+" if part.repeated else "")


def _pack(part: Part) -> list:
    return [part.name, part.slot, sorted(part.common), part.varied, part.pages, part.optional, part.repeated, [_pack(p) for p in part.parts]]


def _unpack(packed: list) -> Part:
    name, slot, common, *rest, parts = packed
    return Part(name, slot, frozenset(common), *rest, [_unpack(p) for p in parts])


def _words(name: str) -> set[str]:
    return set(re.split(r"[^a-z]+", name.partition(" ")[2]))


def _is_aside(name: str, kind: str) -> bool:
    """Whether a container's class, id or role names a side element."""
    if kind not in (ARTICLE, HELD):
        return bool(_words(name) & ASIDE_WORDS)
    classes = [set(re.split(r"[^a-z]+", c)) - {""} for c in name.split(" ")[1:]]
    return any(c & ASIDE_WORDS - {"discussion"} and c <= ASIDE_WORDS | LAYOUT_WORDS for c in classes)


def _below(kind: str, name: str, around: str) -> str:
    """The kind of the places in a container, from the kind of those around it and the element it stands in."""
    tag, words = name.split(" ")[0], _words(name)
    if tag == "header" and kind in (ARTICLE, MAIN, NAMED, HELD):
        return HEADINGS + kind
    if tag == "footer" and around in ("blockquote", "figure"):
        return kind  # names the source of a quotation
    if kind == NONE or tag in ASIDE and tag != "form":
        return NONE
    if tag in ("html", "body") or kind.startswith(HEADINGS):
        return kind
    if tag == "main":  # a page has one, which no side element holds
        return kind if kind in (ARTICLE, HELD) else MAIN
    if tag != "article" and (tag == "form" or _is_aside(name, kind)):
        return NONE if kind in (ARTICLE, HELD) else SIDE
    if kind == SIDE and words & ASIDE_WORDS and not words & MAIN_WORDS:
        return NONE  # such as a comment among comments
    if tag == "article" or words & MAIN_WORDS:
        return HELD if kind in (SIDE, HELD) else ARTICLE if tag == "article" or kind == ARTICLE else NAMED
    return kind


def rules(wrapper: Part) -> dict[str, list]:
    """The places that can hold article text: their kind, and the template's own texts there.

    Outside all main elements, the aligned pages tell which regions change from page
    to page. Such a region is kept whole, with the texts that all pages share in it; a
    region in which no text ever changes belongs to the template.
    """
    places: list[tuple[str, str, Part, bool]] = []

    def walk(part: Part, path: list[str], kind: str, changes: bool) -> None:
        tag = part.name.split(" ")[0]
        own = any(p.slot and (p.varied or p.optional) for p in part.parts)
        for p in part.parts:
            if not p.slot:
                walk(p, [*path, p.name], _below(kind, p.name, tag), changes or own and tag not in ("", "html", "body"))
            elif kind not in (NONE, SIDE) and (not kind.startswith(HEADINGS) or p.name in TITLES):
                places.append((">".join([*path, p.name]), kind.removeprefix(HEADINGS), p, changes or own))

    walk(wrapper, [], PAGE, False)
    varied = any(p.varied for _, kind, p, _ in places if kind == PAGE)
    kept: dict[str, list] = {}
    for place, kind, p, changes in places:
        own = kept.setdefault(place, [kind, []])[1]
        if kind == PAGE and varied and not changes:
            own.extend(p.common)
    return kept


def _chosen(size: Counter[str]) -> set[str]:
    """The kinds of places that hold a page's article, from the length of its text in each.

    A class word, or an article below a container that looks like a side element,
    may also mark a teaser or a byline. If most text is elsewhere, that is kept too.
    """
    if size[ARTICLE]:
        return {ARTICLE, MAIN, NAMED}
    chosen = {MAIN, NAMED} | ({HELD} if size[HELD] >= size[NAMED] else set())
    if size[MAIN] or sum(size[k] for k in chosen) > size[PAGE]:
        return chosen
    return chosen | {PAGE}


def extract(page: str, kept: dict[str, list]) -> str:
    """A page's article text by its host's rules, one line per block."""
    found, size = [], Counter()
    for place, text in read_page(page)[1]:
        kind, own = kept.get(place, (NONE, ()))
        if kind != NONE and not (own and _hash(text) in own):
            found.append((kind, text))
            size[kind] += len(text)
    chosen = _chosen(size)
    return "\n".join(text for kind, text in found if kind in chosen)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from all of ``pages(host, html)``.

    Each task aligns its own pages. A host's partial wrappers, one per task at
    most, are aligned in groups of neighbouring tasks first, so that a host found
    in every task of a large job isn't left to one task.
    """

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Part] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                new = fold(read_page(page)[0])
                found[host] = align(found[host], new) if host in found else new
        if found:
            yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(_pack(w)) for w in found.values()]})

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        whole, *rest = (_unpack(json.loads(w)) for w in sorted(parts["wrapper"]))
        for w in rest:
            whole = align(whole, w)
        return pd.DataFrame({"host": [parts["host"].iloc[0]], "wrapper": [json.dumps(_pack(whole))]})

    partial = pages.select("host", "html").mapInPandas(local, "host string, wrapper string")
    near = partial.withColumn("near", F.floor(F.spark_partition_id() / NEAR_TASKS))
    grouped = near.groupBy("host", "near").applyInPandas(merged, "host string, wrapper string")
    return grouped.groupBy("host").applyInPandas(merged, "host string, wrapper string")


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of each of ``pages(page_id, url, html)``.

    Returns page_id, url, text and n_chars (code points). Pages without an article,
    with a null html or without text give an empty text. Pages whose url is null or
    names no host share one wrapper. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def rule_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            yield pd.DataFrame({"host": batch["host"].tolist(), "rules": [json.dumps(rules(_unpack(json.loads(w)))) for w in batch["wrapper"]]})

    ruled = checkpointed(infer_wrappers(pages).mapInPandas(rule_of, "host string, rules string"), "page-rules")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read: dict[str, dict] = {}
        for batch in (b for b in batches if len(b)):
            for r in batch["rules"].unique():
                if r not in read:
                    read[r] = json.loads(r)
            texts = [extract(page, read[r]) for page, r in zip(batch["html"], batch["rules"])]
            ids = pd.array(batch["page_id"].tolist(), "Int64")
            yield pd.DataFrame({"page_id": ids, "url": batch["url"].tolist(), "text": texts, "n_chars": [len(t) for t in texts]})
            if len(read) > 10_000:
                read.clear()

    return pages.join(ruled, "host").select("page_id", "url", "html", "rules").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return main_text(read_table(spark, root, "pages"))
