"""Table and link extraction from one HTML document.

This is the only per-row Python in the library: Spark has no HTML parser
(``xpath`` needs well-formed XML), so each page is parsed once with the
standard library's ``html.parser`` inside ``mapInArrow``.  The parser is
forgiving: unclosed cells, rows and tables are closed implicitly, text inside
``script`` and ``style`` is never read as markup, and entities are decoded.

Rules for the output:

* every ``table`` element is a table of its own, numbered 0.. by the order of
  its opening tag; a row belongs to its nearest enclosing table and a cell to
  its row;
* a cell's text is all its text nodes, nested elements included, joined by
  one space and then stripped;
* ``th_texts`` lists the stripped, non-empty text nodes of every ``th`` inside
  the table, in document order;
* a cell's ``href`` is the first ``a`` link inside it, resolved against the
  page url;
* ``links`` lists the resolved ``href`` of every ``a`` element of the page.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

_CELL_TAGS = ("td", "th")


class _Table:
    __slots__ = ("idx", "classes", "th_texts", "rows", "row", "cell")

    def __init__(self, idx: int, classes: list[str]):
        self.idx = idx
        self.classes = classes
        self.th_texts: list[str] = []
        self.rows: list[list[dict]] = []
        self.row: list[dict] | None = None
        self.cell: dict | None = None

    def close_cell(self) -> None:
        if self.cell is not None:
            cell = self.cell
            self.cell = None
            self.row.append(
                {"tag": cell["tag"], "text": " ".join(cell["nodes"]).strip(), "href": cell["href"]}
            )

    def close_row(self) -> None:
        self.close_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def finish(self) -> dict:
        self.close_row()
        return {
            "table_idx": self.idx,
            "classes": self.classes,
            "th_texts": self.th_texts,
            "rows": self.rows,
        }


class _PageParser(HTMLParser):
    def __init__(self, base_url: str | None):
        super().__init__(convert_charrefs=True)
        self.base_url = base_url or ""
        self.stack: list[_Table] = []
        self.done: list[dict] = []
        self.links: list[str] = []
        self.n_tables = 0
        self.pending: list[str] = []
        self.raw_text = 0

    # Text arrives in pieces around stray '<' characters; a text node is
    # everything between two pieces of markup.
    def handle_data(self, data: str) -> None:
        if self.raw_text:
            return
        self.pending.append(data)

    def _flush(self) -> None:
        if not self.pending:
            return
        node = "".join(self.pending)
        self.pending = []
        stripped = node.strip()
        in_th = False
        for table in reversed(self.stack):
            if table.cell is not None:
                table.cell["nodes"].append(node)
                if table.cell["tag"] == "th":
                    in_th = True
            if in_th and stripped:
                table.th_texts.append(stripped)

    def _resolve(self, href: str) -> str:
        href = href.strip()
        try:
            return urljoin(self.base_url, href)
        except ValueError:
            return href

    def handle_starttag(self, tag: str, attrs) -> None:
        self._flush()
        if tag in ("script", "style"):
            self.raw_text += 1
            return
        if tag == "table":
            classes = ""
            for k, v in attrs:
                if k == "class" and v:
                    classes = v
                    break
            self.stack.append(_Table(self.n_tables, classes.split()))
            self.n_tables += 1
        elif tag == "tr":
            if self.stack:
                t = self.stack[-1]
                t.close_row()
                t.row = []
        elif tag in _CELL_TAGS:
            if self.stack:
                t = self.stack[-1]
                t.close_cell()
                if t.row is None:
                    t.row = []
                t.cell = {"tag": tag, "nodes": [], "href": None}
        elif tag == "a":
            href = None
            for k, v in attrs:
                if k == "href" and v is not None:
                    href = v
                    break
            if href is not None:
                resolved = self._resolve(href)
                self.links.append(resolved)
                for t in self.stack:
                    if t.cell is not None and t.cell["href"] is None:
                        t.cell["href"] = resolved

    def handle_startendtag(self, tag: str, attrs) -> None:
        # <br/>, <img/> and the like carry no text; a self-closed table or cell is empty.
        if tag in ("table", "tr", "td", "th", "a"):
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)
        else:
            self._flush()

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if tag in ("script", "style"):
            self.raw_text = max(0, self.raw_text - 1)
            return
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            self.done.append(self.stack.pop().finish())
        elif tag == "tr":
            t.close_row()
        elif tag in _CELL_TAGS:
            t.close_cell()

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def result(self) -> tuple[list[dict], list[str]]:
        self._flush()
        while self.stack:
            self.done.append(self.stack.pop().finish())
        self.done.sort(key=lambda t: t["table_idx"])
        return self.done, self.links


def parse_page(html: str | None, url: str | None) -> tuple[list[dict], list[str]]:
    """Tables and links of one page; an empty result for a missing document."""
    if html is None:
        return [], []
    parser = _PageParser(url)
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        # A broken page keeps what was read so far rather than failing the job.
        pass
    return parser.result()
