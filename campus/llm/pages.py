"""Main text of web pages by composite text density.

Every element of a page gets a density: characters for each tag, lowered where
much of the text is links. Boilerplate has many tags and links for little text.
The element whose children have the largest densities in sum holds the article.
The lowest density on its path from the body is the threshold that neighbouring
elements must reach to belong to it too.

Names such as "sidebar" mark boilerplate, but also wrappers ("has-sidebar"). So
the densest element is first found without regard to names, and no element that
holds it is left out for its name.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from campus.llm.shingles import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Never part of an article's text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object option script "
    "select style svg template textarea title video".split())
# A new element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ARTICLE = frozenset(("article", "main"))
# Words in an element's class, id or role that mark menus, adverts, notices, forms and reader comments.
MARKED = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|adsense|sponsored|sponsor|promo|promotion|banner|cookies?|consent|gdpr|"
    r"notices?|alert|newsletter|subscribe|signup|login|paywall|sidebar|menu|navbar|nav|navigation|breadcrumbs?|toolbar|"
    r"share|sharing|social|related|recommended|comments?|commentlist|disqus|respond|replies|footer|contentinfo|"
    r"complementary|popup|modal|overlay|widget|search)(?![a-z])")
# Reader comments are as dense as an article, so only their name tells them apart.
# Names such as "has-comments" or "comments-open" describe a page that has some.
COMMENTS = re.compile(r"(?<!\S)(?!(has|no|with|without|allow)[-_])([a-z0-9]+[-_]+)*(comments?|commentlist|disqus|respond|replies)"
                      r"([-_]+(?!(open|closed|enabled|disabled|on|off)(?!\S))[a-z0-9]+)*(?!\S)")
# A name made of nothing but such words, unlike "social-policy".
ONLY_MARKED = re.compile(rf"(?<!\S){MARKED.pattern}([-_]{MARKED.pattern})*(?!\S)")
CUT_TAG = re.compile(r"<[!/?a-zA-Z]")
PAGE_HEADER = re.compile(r"(?<![a-z])(header|masthead|topbar)(?![a-z])")


class PageTree(HTMLParser):
    """The elements of a page in document order, with their text blocks and counts.

    Elements whose names mark boilerplate are left out, except for those whose
    start tags' numbers are in ``spared``. Without ``spared`` all of them stay.
    """

    def __init__(self, html: str, spared: set[int] | None = None):
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.start_tags = 0
        self.marked: dict[int, int] = {}
        self.tags, self.parents, self.ends = ["html"], [-1], [0]
        self.chars, self.link_chars, self.links = [0], [0], [0]
        self.open = [0]
        self.skipped = 0
        self.in_link = 0
        self.blocks: list[tuple[int, str]] = []
        self.pending: list[str] = []
        self.pending_at = 0
        self.feed(html)
        # A page cut off inside a tag or comment ends before it.
        if CUT_TAG.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self.end_block()
        while self.open:
            self.end_element()

    def end_block(self) -> None:
        text = " ".join("".join(self.pending).split())
        if text:
            self.blocks.append((self.pending_at, text))
        self.pending.clear()

    def end_element(self) -> None:
        node = self.open.pop()
        self.ends[node] = len(self.tags)
        if self.tags[node] == "a":
            self.in_link -= 1
        if self.open:
            parent = self.open[-1]
            for counts in (self.chars, self.link_chars, self.links):
                counts[parent] += counts[node]
            self.links[parent] += self.tags[node] == "a"

    def close_tag(self, tags, within=ARTICLE | {"table", "ul", "ol", "dl", "select"}) -> None:
        """End the innermost open element of these tags, unless another container is in between."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                while len(self.open) > depth:
                    self.end_element()
                return
            if tag in within:
                return

    def left_out(self, tag: str, attrs: list) -> bool:
        if tag in LEFT_OUT:
            return True
        if tag in ("html", "body", "article", "main"):
            inside = any(self.tags[n] == "article" for n in self.open)
            if tag != "article" or not inside:
                return False
        marks = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        if COMMENTS.search(marks) or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs):
            return True
        in_article = any(self.tags[n] in ARTICLE for n in self.open)
        if not in_article and tag == "header":
            return True
        part = in_article and (tag == "section" or tag in HEADINGS)
        if not (ONLY_MARKED if part else MARKED).search(marks) and (in_article or not PAGE_HEADER.search(marks)):
            return False
        if self.spared is None:
            self.marked[len(self.tags)] = self.start_tags
            return False
        return self.start_tags not in self.spared

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.start_tags += 1
        if self.skipped:
            self.skipped += tag == self.skipped_tag
            return
        if tag in BLOCKS:
            self.end_block()
            self.close_tag({"p"}, ARTICLE | BLOCKS - {"p"})
            if tag in ENDS:
                self.close_tag(ENDS[tag])
        elif tag == "br":
            self.pending.append(" ")
        if tag in VOID:
            return
        if self.left_out(tag, attrs):
            self.skipped, self.skipped_tag = 1, tag
            return
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(self.open[-2])
        self.in_link += tag == "a"
        for counts in (self.ends, self.chars, self.link_chars, self.links):
            counts.append(0)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # HTML ignores the slash of <div/>.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.skipped -= tag == self.skipped_tag
            return
        if tag in BLOCKS:
            self.end_block()
        if tag not in ("html", "body"):
            self.close_tag({tag}, ARTICLE - {tag} if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.skipped:
            return
        if not self.pending:
            self.pending_at = next(n for n in reversed(self.open) if n == 0 or self.tags[n] in BLOCKS)
        self.pending.append(data)
        size = len(data) - data.count(" ")
        self.chars[self.open[-1]] += size
        if self.in_link:
            self.link_chars[self.open[-1]] += size

    def densities(self) -> list[float]:
        """Characters for each tag, times a factor that falls with the share of links."""
        page_links = self.link_chars[0] / max(1, self.chars[0])
        found = []
        for node, chars in enumerate(self.chars):
            tags = max(1, self.ends[node] - node - 1)
            if not chars:
                found.append(0.0)
                continue
            linked, links = max(1, self.link_chars[node]), max(1, self.links[node])
            base = math.log(chars * linked / max(1, chars - linked) + page_links * chars + math.e)
            factor = math.log(max(math.e, chars / linked * tags / links)) / math.log(max(math.e, base))
            found.append(chars / tags * factor)
        return found

    def path_to_densest(self, densities: list[float]) -> list[int]:
        """The element whose children have the largest densities in sum, and those around it."""
        sums = [0.0] * len(densities)
        for node in range(1, len(densities)):
            sums[self.parents[node]] += densities[node]
        best = max(range(len(sums)), key=lambda n: (sums[n], self.chars[n], -n))
        path = [best]
        while self.parents[path[-1]] >= 0:
            path.append(self.parents[path[-1]])
        return path

    def article_text(self) -> str:
        densities = self.densities()
        path = self.path_to_densest(densities)
        best = path[0]
        outer = next((n for n in path if self.tags[n] == "article"), None)
        if outer is not None:
            kept = [(outer, self.ends[outer])]
        else:
            limit = min(densities[n] for n in path)
            kept = [(best, self.ends[best])] + [
                (n, self.ends[n]) for n in range(1, len(densities)) if self.parents[n] in path[1:] and n not in path
                and (densities[n] >= limit or self.tags[n] in HEADINGS)]
        above = set(path[1:]) if outer is None else ()
        return "\n".join(text for at, text in self.blocks if at in above or any(i <= at < j for i, j in kept))


def main_text(html: str | None) -> str:
    if not html:
        return ""
    tree = PageTree(html)
    if tree.marked:
        around = tree.path_to_densest(tree.densities())
        tree = PageTree(html, {tree.marked[n] for n in around if n in tree.marked})
    return tree.article_text()


def extract_text(pages: DataFrame, kept: list[str]) -> DataFrame:
    """Columns ``kept`` of ``pages`` (with html), the main text and n_chars, its code points.

    White space inside a block becomes one blank, and blocks are joined by line
    feeds in page order. Null and empty pages, and pages without an article,
    have an empty text.
    """
    def extract(batches):
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=[*kept, "text", "n_chars"])

    schema = StructType([*(pages.schema[c] for c in kept),
                         StructField("text", StringType()), StructField("n_chars", LongType())])
    return pages.select(*kept, F.col("html")).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"), ["page_id", "url"])
