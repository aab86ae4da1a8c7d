"""Parse RDF/XML catalog files into a DataFrame of statements.

Spark's XML reader matches prefixes rather than namespaces and needs the elements declared in advance, so each
file is parsed in a task with the standard library. Namespaces are resolved per file, so a file's rows never depend on
another file. All cross-file processing is left to Spark.

In unabbreviated RDF/XML, node and property elements alternate. The abbreviated syntax (*short forms*) omits elements::

    <lib:ebook dcterms:title="Tides">                       a property attribute on a node element
      <dcterms:language rdf:value="en"/>                    a node defined by attributes on an empty property element
      <dcterms:subject rdf:parseType="Resource">            a property element with an implicit blank node
        <rdf:value>Sea</rdf:value>
    <lib:agent rdf:ID="ann">                                shorthand for ``rdf:about="#ann"``
"""

import codecs
import itertools
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from urllib.parse import urljoin
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tomekin.workers import register_pickle_by_value

register_pickle_by_value(__name__)

STATEMENT_COLUMNS = {
    "file_path": "string",
    "node": "string",
    "predicate": "string",
    "target": "string",
    "is_literal": "boolean",
    "form": "string",
    "name": "string",
    "type_name": "string",
    "parent": "string",
    "parent_name": "string",
    "problem": "string",
    "prefix": "string",
    "namespace": "string",
    "n_declaring": "int64",
}
# The standard RDF and Dublin Core namespaces. The namespace for books and agents is catalog-specific.
STANDARD_NAMESPACES = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "dcterms": "http://purl.org/dc/terms/",
}
# Prefixes used by the jobs. If a file does not use one, its namespace is inferred from the first listed term present.
NAMESPACE_IDENTIFYING_TERMS = {
    "rdf": ("RDF",),
    "dcterms": ("issued", "title", "language", "subject", "creator"),
    "lib": ("ebook", "agent", "name"),
}
# Approximate limit on buffered statements, which as Python objects are many times larger than their source files.
STATEMENT_BATCH_SIZE = 5000

_XML_NAMESPACE = "http://www.w3.org/XML/1998/namespace"
# RDF attributes that define document structure rather than properties.
_RDF_SYNTAX_ATTRIBUTES = ("about", "nodeID", "ID", "resource", "datatype", "parseType")
_URI_SCHEME_RE = re.compile("[A-Za-z][A-Za-z0-9+.-]*:")
# Encodings detectable from a file's first character. UTF-32 comes first because its leading bytes can match UTF-16.
_WIDE_ENCODINGS = ("utf-32-le", "utf-32-be", "utf-16-le", "utf-16-be")
_WIDE_ENCODING_BY_PREFIX = {
    char.encode(encoding): encoding
    for encoding in _WIDE_ENCODINGS
    for char in "\ufeff<"
}
_DECLARED_ENCODING_RE = re.compile(rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)""")


class Namespaces(dict[str, str]):
    """A mapping from prefix to namespace URI."""

    def expand(self, name: str) -> str:
        """Expand ``prefix:local`` or ``<uri>`` to a full URI."""
        if name.startswith("<") and name.endswith(">"):
            return name[1:-1]
        prefix, _, local_name = name.partition(":")
        if prefix not in self:
            raise ValueError(
                f"{name!r} is neither <uri> nor a name with one of the given or declared prefixes."
            )
        return self[prefix] + local_name

    def keep(self, df: DataFrame, uri: Column, name: str) -> DataFrame:
        """Filter to the rows whose ``uri`` equals the expanded ``name``."""
        return df.where(uri == self.expand(name))


def parse_statements(
    files: DataFrame, overrides: Mapping[str, str], short_forms: bool = True
) -> DataFrame:
    """Parse ``file_path, content`` rows into one row per triple. Binary content is decoded with its detected encoding.

    ``name`` is the predicate abbreviated with a prefix from ``NAMESPACE_IDENTIFYING_TERMS``, using the namespace from
    ``overrides`` or else from the source file. ``type_name`` is the target of an ``rdf:type`` triple, abbreviated the
    same way. ``parent`` and ``parent_name`` identify the node and property that enclose the triple's subject. ``form``
    is 'attribute' if the target comes from a property attribute, 'resource' if it comes from a child of an
    ``rdf:parseType="Resource"`` property, and 'element' otherwise.

    An unparseable file produces a single row with only its path and the error in ``problem``. Additional rows record
    each ``prefix`` to ``namespace`` binding and how many parsed files declare it explicitly.
    """
    row_type = pa.struct(
        {
            name: pa.type_for_alias(type_alias)
            for name, type_alias in STATEMENT_COLUMNS.items()
        }
    )
    overrides, null_triple, null_binding = dict(overrides), [None] * 9, [None] * 3

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, binding_counts = [], Counter()
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if len(rows) >= STATEMENT_BATCH_SIZE:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows = []
                try:
                    document = _RdfDocument(
                        path, _decode_content(content.as_py()), overrides, short_forms
                    )
                    rows += [
                        (path, *triple, None, *null_binding)
                        for triple in document.triples()
                    ]
                except (ElementTree.ParseError, ValueError, RecursionError) as error:
                    rows.append((path, *null_triple, str(error), *null_binding))
                    continue
                binding_counts.update(
                    dict.fromkeys(document.own, 0) | dict.fromkeys(document.declared, 1)
                )
            rows += [
                (None, *null_triple, None, *binding, n)
                for binding, n in binding_counts.items()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files.select("file_path", "content").mapInArrow(
        parse_batches, from_arrow_type(row_type)
    )


class _RdfDocument:
    """A parsed RDF/XML file.

    ``declared`` holds its declared ``prefix, namespace`` pairs, and ``own`` the resolved pairs for the jobs' prefixes.
    """

    def __init__(
        self, path: str, content: str, overrides: dict[str, str], short_forms: bool
    ):
        self._root, self.declared = _parse_xml(content)
        used_bindings = [
            (prefix, uri)
            for prefix, uri in self.declared
            if prefix in NAMESPACE_IDENTIFYING_TERMS and f"{prefix}:" in content
        ]
        self.own = [
            (prefix, uri)
            for prefix in NAMESPACE_IDENTIFYING_TERMS
            for uri in self._namespaces_of(prefix, overrides, used_bindings)
        ]
        self._rdf = self.own[0][1]
        self._path, self._short_forms = path, short_forms
        self._node_numbers = itertools.count(1)
        self._found = []

    def triples(self) -> list[tuple]:
        """Return one tuple per triple, with the columns from ``node`` through ``parent_name``."""
        for node in self._root:
            self._visit_node(node, _get_base_uri(self._root, ""), (None, None))
        return self._found

    def _namespaces_of(
        self,
        prefix: str,
        overrides: dict[str, str],
        used_bindings: list[tuple[str, str]],
    ) -> list[str]:
        if prefix in overrides:
            return [overrides[prefix]]
        if declared := [
            uri for bound_prefix, uri in used_bindings if bound_prefix == prefix
        ]:
            return declared
        tags = [
            _split(tag)
            for element in self._root.iter()
            for tag in (element.tag, *element.attrib)
        ]
        inferred = [
            uri
            for term in NAMESPACE_IDENTIFYING_TERMS[prefix]
            for uri, local_name in tags
            if uri and local_name == term
        ]
        return inferred[:1] or [
            uri
            for bound_prefix, uri in STANDARD_NAMESPACES.items()
            if bound_prefix == prefix
        ]

    def _name(self, uri: str) -> str | None:
        """Abbreviate a URI to ``prefix:local``. If prefixes share a namespace, prefer the one this term identifies."""
        candidates = [
            (prefix, uri[len(namespace) :])
            for prefix, namespace in self.own
            if uri.startswith(namespace)
        ]
        if len(candidates) > 1:
            candidates.sort(
                key=lambda qname: (
                    len(qname[1]),
                    qname[1] not in NAMESPACE_IDENTIFYING_TERMS[qname[0]],
                )
            )
        return ":".join(candidates[0]) if candidates else None

    def _syntax(self, element: Element, local_name: str) -> str | None:
        return element.get(f"{{{self._rdf}}}{local_name}")

    def _state(
        self,
        node: str,
        predicate: str,
        target: str,
        is_literal: bool,
        form: str,
        parent: tuple,
    ) -> None:
        name = self._name(predicate)
        type_name = (
            self._name(target) if name == "rdf:type" and not is_literal else None
        )
        self._found.append(
            (node, predicate, target, is_literal, form, name, type_name, *parent)
        )

    def _node_name(self, element: Element, base: str, uri_attribute: str) -> str:
        node_number = next(self._node_numbers)
        uri = self._syntax(element, uri_attribute)
        if uri is not None:
            return self._reference(base, uri)
        if (
            self._short_forms
            and uri_attribute == "about"
            and (fragment := self._syntax(element, "ID"))
        ):
            return self._reference(base, f"#{fragment}")
        node_id = self._syntax(element, "nodeID")
        return f"_:{self._path}#{node_number if node_id is None else node_id}"

    def _reference(self, base: str, uri: str) -> str:
        """Resolve a URI reference. Without a base, scope a bare fragment to this file to avoid cross-file collisions."""
        return (
            self._path + uri
            if self._short_forms and not base and uri.startswith("#")
            else _resolve_uri(base, uri)
        )

    def _visit_node(self, element: Element, base: str, parent: tuple) -> str:
        base = _get_base_uri(element, base)
        node = self._node_name(element, base, "about")
        type_uri = "".join(_split(element.tag))
        if type_uri != self._rdf + "Description":
            self._state(node, self._rdf + "type", type_uri, False, "element", parent)
        self._state_attributes(node, self._property_attributes(element), base, parent)
        for prop in element:
            self._visit_property(node, prop, base, "element", parent)
        return node

    def _visit_property(
        self, node: str, prop: Element, base: str, form: str, parent: tuple
    ) -> None:
        predicate = "".join(_split(prop.tag))
        if self._short_forms and self._syntax(prop, "parseType") == "Literal":
            targets, text = [], "".join(prop.itertext())
        else:
            targets = self._targets(
                prop, _get_base_uri(prop, base), (node, self._name(predicate))
            )
            text = prop.text or ""
        for target in targets or [text]:
            self._state(node, predicate, target, not targets, form, parent)

    def _targets(self, prop: Element, base: str, parent: tuple) -> list[str]:
        """Visit a property's target nodes and return their identifiers."""
        is_resource_type = (
            self._short_forms and self._syntax(prop, "parseType") == "Resource"
        )
        if len(prop) and not is_resource_type:
            return [self._visit_node(nested, base, parent) for nested in prop]
        attributes = self._property_attributes(prop)
        resource = self._syntax(prop, "resource")
        is_empty = not (prop.text or "").strip()
        if is_resource_type or (
            self._short_forms
            and is_empty
            and (attributes or self._syntax(prop, "nodeID"))
        ):
            node = self._node_name(prop, base, "resource")
            self._state_attributes(node, attributes, base, parent)
            for child in prop:
                self._visit_property(node, child, base, "resource", parent)
            return [node]
        return [] if resource is None else [self._reference(base, resource)]

    def _property_attributes(self, element: Element) -> dict[str, str]:
        if not self._short_forms:
            return {}
        attributes = ((*_split(tag), value) for tag, value in element.items())
        return {
            uri + local_name: value
            for uri, local_name, value in attributes
            if uri not in ("", _XML_NAMESPACE)
            and not (uri == self._rdf and local_name in _RDF_SYNTAX_ATTRIBUTES)
        }

    def _state_attributes(
        self, node: str, attributes: dict[str, str], base: str, parent: tuple
    ) -> None:
        for predicate, value in attributes.items():
            is_literal = predicate != self._rdf + "type"
            target = value if is_literal else self._reference(base, value)
            self._state(node, predicate, target, is_literal, "attribute", parent)


def _decode_content(content: str | bytes | None) -> str:
    """Decode bytes as UTF-8 with a Latin-1 fallback, like all plain text files, unless they specify another encoding.

    Other encodings are decoded strictly. A UTF-8 or Latin-1 declaration is not trusted because files keep it when
    converted between the two, and Latin-1 text is rarely valid UTF-8.
    """
    if not isinstance(content, bytes):
        return content or ""
    detected = [
        encoding
        for prefix, encoding in _WIDE_ENCODING_BY_PREFIX.items()
        if content.startswith(prefix)
    ]
    declared = _DECLARED_ENCODING_RE.match(content)
    encoding = (
        detected[0] if detected else declared[1].decode() if declared else "utf-8"
    )
    try:
        encoding = "utf-8" if codecs.lookup(encoding).name == "iso8859-1" else encoding
        return content.decode(encoding)
    except LookupError as error:
        raise ValueError(f"unknown encoding: {encoding}") from error
    except UnicodeDecodeError:
        if codecs.lookup(encoding).name != "utf-8":
            raise
        return content.decode("latin-1")


def _parse_xml(content: str) -> tuple[Element, list[tuple[str, str]]]:
    """Parse an XML document and return its root element and declared ``prefix, namespace`` pairs."""
    parser = ElementTree.XMLPullParser(["start-ns", "end"])
    parser.feed(content)
    events = list(parser.read_events())
    parser.close()
    events += parser.read_events()
    return events[-1][1], list(
        dict.fromkeys(
            binding for event, binding in events if event == "start-ns" and binding[0]
        )
    )


def _get_base_uri(element: Element, parent_base: str) -> str:
    xml_base = element.get(f"{{{_XML_NAMESPACE}}}base")
    return parent_base if xml_base is None else _resolve_uri(parent_base, xml_base)


def _resolve_uri(base: str, uri: str) -> str:
    """Resolve ``uri`` against ``base``. Absolute URIs are identifiers, so they are returned unchanged."""
    return uri if _URI_SCHEME_RE.match(uri) else urljoin(base, uri)


def _split(tag: str) -> tuple[str, str]:
    namespace, _, local_name = tag.rpartition("}")
    return namespace[1:], local_name
