"""Load RDF/XML documents stored one per row into triples.

Spark has no RDF/XML reader, so each document is parsed on the executor that
holds its row, in parallel across documents. A document that is not well-formed
XML, declares a DTD or breaks the syntax is rejected whole and reported with
its path.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trama.functions import rdf_terms as T
from trama.sources.tables import saved

_X = "{http://www.w3.org/XML/1998/namespace}"
_R = "{" + T.RDF + "}"
# rdf: attributes that are syntax, not properties.
_SYNTAX = {_R + n for n in ("about", "ID", "nodeID", "resource", "datatype", "parseType")}
# Scheme, authority, path, query and fragment of an IRI reference.
_PARTS = re.compile(r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)
COLUMNS = ["ruta", "motivo", *T.TRIPLE_COLUMNS]
#: Triples gathered before they are handed on.
HELD = 20_000


class RejectedDocument(ValueError):
    """The document is not RDF/XML."""


class _Builder(ET.TreeBuilder):
    """Notes the prefix of each namespace, and rejects DTDs."""

    def __init__(self) -> None:
        super().__init__()
        self.prefixes: dict[str, str] = {}

    def start_ns(self, prefix: str, uri: str) -> None:
        if uri not in self.prefixes:
            while prefix in self.prefixes.values():  # elsewhere it stands for another namespace
                prefix += "_"
            self.prefixes[uri] = prefix

    def doctype(self, name, pubid, system):
        raise RejectedDocument("declares a DTD")


def resolve(base: str, ref: str) -> str:
    """An IRI reference made absolute; an absolute one stays as it is."""
    scheme, host, path, query, fragment = _PARTS.fullmatch(ref).groups()
    if scheme or not base:
        return ref
    scheme, base_host, base_path, base_query, _ = _PARTS.fullmatch(base).groups()
    if host is None:
        host = base_host
        if not path:
            path, query = base_path, base_query if query is None else query
        elif not path.startswith("/"):
            path = (base_path[:base_path.rfind("/") + 1] or "/") + path
    steps = []
    for step in path.split("/"):
        if step == ".." and len(steps) > 1:
            steps.pop()
        elif step not in (".", ".."):
            steps.append(step)
    if path.endswith(("/.", "/..")):
        steps.append("")
    return "".join([f"{scheme}:" if scheme else "", "" if host is None else f"//{host}", "/".join(steps),
                    "" if query is None else f"?{query}", "" if fragment is None else f"#{fragment}"])


def _name(tag: str) -> str:
    """The IRI that an element or attribute name stands for."""
    if not tag.startswith("{"):
        raise RejectedDocument(f"name without namespace: {tag}")
    return tag[1:].replace("}", "", 1)


def _markup(el: ET.Element, prefixes: dict[str, str]) -> str:
    """The content of an element as canonical XML; elements are written one by one, however deep they lie."""
    out = [escape(el.text or "")]
    for child in el:
        to = ET.C14NWriterTarget(out.append)
        for namespace, prefix in prefixes.items():
            to.start_ns(prefix, namespace)
        todo: list[ET.Element | tuple[str, str | None]] = [child]
        while todo:
            x = todo.pop()
            if isinstance(x, tuple):  # an element's name, when all it holds is written
                to.end(x[0])
                to.data(x[1] or "")
                continue
            to.start(x.tag, dict(x.attrib))
            to.data(x.text or "")
            todo += (x.tag, x.tail if x is not child else None), *reversed(x)
        out.append(escape(child.tail or ""))
    return "".join(out)


class _Document:
    """Walks a document's elements by a list of those still to read, so nesting may be of any depth."""

    def __init__(self, path: str, prefixes: dict[str, str]):
        self.prefixes = prefixes
        self.scope = hashlib.sha256(path.encode()).hexdigest()[:16]
        self.blanks = 0
        self.out: list[tuple] = []
        self.todo: list[tuple[ET.Element, str, str, str]] = []  # elements whose children are properties of a subject

    def blank(self) -> str:
        self.blanks += 1
        return f"_:{self.scope}g{self.blanks}"

    def named(self, label: str) -> str:
        return f"_:{self.scope}x{label}"

    def link(self, s: str, p: str, o: str) -> tuple:
        self.out.append((s, p, o, "bnode" if o.startswith("_:") else "iri", "", ""))
        return self.out[-1]

    def literal(self, s: str, p: str, value: str, lang: str = "", dtype: str | None = None) -> tuple:
        kind = dtype or (T.RDF_LANGSTRING if lang else T.XSD_STRING)
        self.out.append((s, p, value, "literal", kind, "" if dtype else lang.lower()))
        return self.out[-1]

    def attributes(self, el: ET.Element, s: str, base: str, lang: str) -> None:
        """Attributes that state properties."""
        for name, value in el.attrib.items():
            if name == _R + "type":
                self.link(s, T.RDF_TYPE, resolve(base, value))
            elif name not in _SYNTAX and not name.startswith(_X):
                self.literal(s, _name(name), value, lang)

    def node(self, el: ET.Element, base: str, lang: str) -> str:
        """Read a node element, leaving its properties for later; returns the node."""
        a = el.attrib
        base, lang = resolve(base, a.get(_X + "base", "")) if _X + "base" in a else base, a.get(_X + "lang", lang)
        if _R + "about" in a:
            s = resolve(base, a[_R + "about"])
        elif _R + "ID" in a:
            s = resolve(base, "#" + a[_R + "ID"])
        else:
            s = self.named(a[_R + "nodeID"]) if _R + "nodeID" in a else self.blank()
        if el.tag != _R + "Description":
            self.link(s, T.RDF_TYPE, _name(el.tag))
        self.attributes(el, s, base, lang)
        self.todo.append((el, s, base, lang))
        return s

    def property(self, el: ET.Element, s: str, p: str, base: str, lang: str) -> tuple:
        """Read a property element; returns the triple it states."""
        a, kind = el.attrib, el.get(_R + "parseType")
        if kind == "Resource":
            o = self.blank()
            self.todo.append((el, o, base, lang))
            return self.link(s, p, o)
        if kind == "Collection":
            items = [self.node(child, base, lang) for child in el]
            cells = [self.blank() for _ in items] + [T.RDF + "nil"]
            for cell, item, rest in zip(cells, items, cells[1:]):
                self.link(cell, T.RDF + "first", item)
                self.link(cell, T.RDF + "rest", rest)
            return self.link(s, p, cells[0])
        if kind is not None:
            return self.literal(s, p, _markup(el, self.prefixes), dtype=T.RDF + "XMLLiteral")
        if len(el):
            if len(el) > 1 or (el.text or "").strip() or (el[0].tail or "").strip():
                raise RejectedDocument(f"mixed content in {_name(el.tag)}")
            return self.link(s, p, self.node(el[0], base, lang))
        stated = any(k == _R + "type" or k not in _SYNTAX and not k.startswith(_X) for k in a)
        if _R + "resource" in a or _R + "nodeID" in a or stated and not el.text:
            o = (resolve(base, a[_R + "resource"]) if _R + "resource" in a
                 else self.named(a[_R + "nodeID"]) if _R + "nodeID" in a else self.blank())
            self.attributes(el, o, base, lang)
            return self.link(s, p, o)
        dtype = a.get(_R + "datatype")
        return self.literal(s, p, el.text or "", lang, dtype and resolve(base, dtype))

    def read(self, root: ET.Element) -> list[tuple]:
        base, lang = root.get(_X + "base", ""), root.get(_X + "lang", "")
        for el in root if root.tag == _R + "RDF" else [root]:
            self.node(el, base, lang)
        while self.todo:
            parent, s, base, lang = self.todo.pop()
            items = 0
            for el in parent:
                items += el.tag == _R + "li"
                p = f"{T.RDF}_{items}" if el.tag == _R + "li" else _name(el.tag)
                own = resolve(base, el.get(_X + "base")) if _X + "base" in el.attrib else base
                triple = self.property(el, s, p, own, el.get(_X + "lang", lang))
                if _R + "ID" in el.attrib:  # the statement itself is described too
                    statement = resolve(own, "#" + el.get(_R + "ID"))
                    self.link(statement, T.RDF_TYPE, T.RDF + "Statement")
                    self.link(statement, T.RDF + "subject", s)
                    self.link(statement, T.RDF + "predicate", p)
                    self.out.append((statement, T.RDF + "object", *triple[2:]))
        return self.out


def parse_document(path: str, text: str) -> list[tuple]:
    """Triples of one RDF/XML document; raises RejectedDocument if broken."""
    try:
        builder = _Builder()
        parser = ET.XMLParser(target=builder)
        parser.feed(text)
        root = parser.close()
    except ET.ParseError as err:
        raise RejectedDocument(f"not well-formed: {err}") from err
    return _Document(path, builder.prefixes).read(root)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    for batch in batches:
        for path, text in zip(batch["ruta"], batch["contenido"], strict=True):
            try:
                rows += [(path, None, *triple) for triple in parse_document(path, text)]
            except RejectedDocument as err:
                rows.append((path, str(err), *[None] * len(T.TRIPLE_COLUMNS)))
            if len(rows) >= HELD:
                yield pd.DataFrame(rows, columns=COLUMNS)
                rows = []
    yield pd.DataFrame(rows, columns=COLUMNS)


def parse_rdfxml(docs: DataFrame, path_col: str = "ruta", text_col: str = "contenido") -> tuple[DataFrame, DataFrame]:
    """Returns (triples, rejected): the set of triples of accepted documents
    and (ruta, motivo) for each rejected one. Documents are parsed once, into the work folder."""
    parsed = saved(docs.select(F.col(path_col).alias("ruta"), F.col(text_col).alias("contenido"))
                   .mapInPandas(_parse, ", ".join(f"{c} string" for c in COLUMNS)), "rdfxml")
    return (parsed.where("motivo is null").select(*T.TRIPLE_COLUMNS).distinct(),
            parsed.where("motivo is not null").select("ruta", "motivo"))
