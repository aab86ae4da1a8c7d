"""Row-by-row Python reference implementations of the catalog and mirror jobs. Each takes a folder of tables."""

import re
from collections import Counter, defaultdict
from itertools import product
from urllib.parse import urljoin
from xml.etree import ElementTree

import numpy as np

from tests.support.tables import read_rows

RDF, TERMS, LIB = (
    "{http://ns.example/rdf#}",
    "{http://ns.example/terms/}",
    "{http://ns.example/library/}",
)
AUTHOR_PATH = f"{TERMS}creator", f"{LIB}name"


def strip(
    content: str,
    markers: list[tuple[str, str]],
    max_header_lines: int = 600,
    min_body_lines: int = 100,
) -> list[str]:
    """Return the lines of a mirror file with the header, footer and legal boilerplate removed."""
    lines, n_appended, in_legal_block = [], 0, False
    for line in content.splitlines():
        kinds = {kind for kind, prefix in markers if line.startswith(prefix)}
        if "start" in kinds and n_appended <= max_header_lines:
            lines.clear()
        elif "end" in kinds and n_appended >= min_body_lines:
            return lines
        elif kinds & {"legal_start", "legal_end"}:
            in_legal_block = "legal_start" in kinds
        elif not in_legal_block:
            lines.append(line)
            n_appended += 1
    return lines


def strip_boilerplate(folder):
    markers = read_rows(folder, "boilerplate_markers")
    for path, content, _ in read_rows(folder, "mirror_files"):
        lines = strip(content or "", markers)
        yield (
            (path, None, None)
            if content is None
            else (path, "\n".join(lines), len(lines))
        )


def select_mirror_books(folder) -> dict[int, tuple]:
    """Return the path, cleaned text and modification time of each book's preferred file."""
    markers = read_rows(folder, "boilerplate_markers")
    files = {
        path: (content, modified_at)
        for path, content, modified_at in read_rows(folder, "mirror_files")
        if content is not None
    }
    books = {}
    for book in {
        int(digits) for path in files for digits in re.findall("[0-9]+", path)
    }:
        stem = f"{'/'.join(str(book)[:-1]) or '0'}/{book}/{book}"
        paths = [
            stem + suffix
            for suffix in (".txt", "-8.txt", "-0.txt")
            if stem + suffix in files
        ]
        if paths and 0 < book < 10**18:
            content, modified_at = files[paths[0]]
            books[book] = paths[0], "\n".join(strip(content, markers)), modified_at
    return books


def listed(folder, books) -> list[int]:
    """Return the sorted IDs from ``books`` that appear in the text listing."""
    lines = {line.strip(" \t\n\v\f\r") for (line,) in read_rows(folder, "text_listing")}
    return sorted(book for book in books if f"{book}.txt" in lines)


def stream_clean_texts(folder):
    return [
        (book, path, text)
        for book, (path, text, _) in select_mirror_books(folder).items()
    ]


def fetch_clean_texts(folder):
    books = select_mirror_books(folder)
    return [(book, *books[book][:2]) for book in listed(folder, books)]


def text_store_upsert(folder):
    store = {
        book: (text, saved_at, "kept")
        for book, text, saved_at in read_rows(folder, "book_texts")
    }
    for book, (_, text, modified_at) in select_mirror_books(folder).items():
        if book not in store or modified_at > store[book][1]:
            store[book] = text, modified_at, "updated" if book in store else "inserted"
    return [(book, *row) for book, row in store.items()]


def _parse_rdf_documents(folder):
    for path, content, fetched_at in read_rows(folder, "rdf_files"):
        try:
            root = ElementTree.fromstring(content or "")
        except ElementTree.ParseError:
            continue
        if path.endswith(".rdf"):
            yield path, fetched_at, root, root.get(
                "{http://www.w3.org/XML/1998/namespace}base", ""
            )


def _find_texts(element, path: str) -> set[str]:
    return {node.text or "" for node in element.findall(path)}


def _extract_book_records(folder):
    """Yield one metadata record per book per RDF file."""
    for path, fetched_at, root, base in _parse_rdf_documents(folder):
        books = defaultdict(lambda: defaultdict(set))
        for ebook in root.iter(f"{LIB}ebook"):
            metadata = books[urljoin(base, ebook.get(f"{RDF}about"))]
            for field in ("title", "issued"):
                metadata[field] |= _find_texts(ebook, TERMS + field)
            for field in ("language", "subject"):
                metadata[field] |= _find_texts(ebook, f"{TERMS}{field}/*/{RDF}value")
            for creator in ebook.findall(f"{TERMS}creator"):
                links = [agent.get(f"{RDF}about") for agent in creator] or [
                    creator.get(f"{RDF}resource")
                ]
                metadata["creator"] |= {urljoin(base, link) for link in links if link}
        yield from (
            (book, path, fetched_at, metadata) for book, metadata in books.items()
        )


def _merge_book_records(
    folder, *fields: str, optional: tuple[str, ...] = ()
) -> list[tuple]:
    agent_names = defaultdict(set)
    books = defaultdict(lambda: defaultdict(set))
    for _, _, root, base in _parse_rdf_documents(folder):
        for agent in root.iter(f"{LIB}agent"):
            agent_names[urljoin(base, agent.get(f"{RDF}about"))] |= _find_texts(
                agent, f"{LIB}name"
            )
    for book, _, _, metadata in _extract_book_records(folder):
        metadata["author"] = {
            name for agent in metadata["creator"] for name in agent_names[agent]
        }
        for field, values in metadata.items():
            books[book][field] |= values
    return [
        row
        for book, metadata in books.items()
        for row in product(
            [book],
            *(metadata[name] for name in fields),
            *(metadata[name] or [None] for name in optional),
        )
    ]


def catalog_collate(folder):
    return _merge_book_records(
        folder, "title", "issued", optional=("language", "author", "subject")
    )


def rdf_required_attributes(folder):
    return _merge_book_records(folder, "title", "issued", "language")


def rdf_book_authors(folder):
    return _merge_book_records(folder, "author")


def rdf_book_subjects(folder):
    return _merge_book_records(folder, "subject")


def rdf_field_forms(folder):
    for field in ("title", "issued", "language", "author", "subject"):
        name = "published" if field == "issued" else field
        yield from (
            (book, name, value, "element")
            for book, value in _merge_book_records(folder, field)
        )


def rdf_triples(folder):
    triples = set()
    for path, _, root, base in _parse_rdf_documents(folder):
        depths = {root: 0}
        for element in root.iter():
            depths.update(dict.fromkeys(element, depths[element] + 1))
        node_ids = {}
        for i, node in enumerate(
            (element for element in root.iter() if depths[element] % 2), start=1
        ):
            about = node.get(f"{RDF}about")
            node_ids[node] = (
                f"_:{path}#{node.get(f'{RDF}nodeID', i)}"
                if about is None
                else urljoin(base, about)
            )
        for node, node_id in node_ids.items():
            if node.tag != f"{RDF}Description":
                triples.add((node_id, _uri(f"{RDF}type"), _uri(node.tag), False))
            for prop in node:
                resource = prop.get(f"{RDF}resource")
                links = [node_ids[child] for child in prop] or (
                    [] if resource is None else [urljoin(base, resource)]
                )
                objects = [(link, False) for link in links] or [(prop.text or "", True)]
                triples.update((node_id, _uri(prop.tag), *obj) for obj in objects)
    return triples


def rdf_query_answers(folder):
    objects = defaultdict(list)
    for node, predicate, obj, is_literal in rdf_triples(folder):
        objects[(node, False), predicate].append((obj, is_literal))

    def resolve_path(book: str, *path: str) -> list[str]:
        nodes = [(book, False)]
        for step in path:
            nodes = [
                obj for node in nodes for obj in objects.get((node, _uri(step)), [])
            ]
        return [value for value, _ in nodes]

    for book in {node for (node, _), _ in objects}:
        titles_and_dates = [
            resolve_path(book, TERMS + field) for field in ("title", "issued")
        ]
        authors = resolve_path(book, *AUTHOR_PATH)
        languages, subjects = (
            resolve_path(book, TERMS + field, f"{RDF}value")
            for field in ("language", "subject")
        )
        nulls = [None]
        yield from product(["authors"], [book], nulls, nulls, nulls, authors, nulls)
        yield from product(["subjects"], [book], nulls, nulls, nulls, nulls, subjects)
        yield from product(
            ["required"], [book], *titles_and_dates, languages, nulls, nulls
        )
        yield from product(
            ["all"],
            [book],
            *titles_and_dates,
            languages or nulls,
            authors or nulls,
            subjects or nulls,
        )


def rdf_vocabulary(folder):
    triples = rdf_triples(folder)
    node_types = defaultdict(set)
    usages = defaultdict(list)
    for node, predicate, obj, _ in triples:
        if predicate == _uri(f"{RDF}type"):
            node_types[node].add(obj)
    for node, predicate, _, is_literal in triples:
        for node_type in node_types[node] or [""]:
            usages[node_type, predicate].append((node, is_literal))
    parsed_paths = {path for path, *_ in _parse_rdf_documents(folder)}
    contents = "".join(
        content
        for path, content, _ in read_rows(folder, "rdf_files")
        if path in parsed_paths
    )
    namespaces = set(re.findall(r'xmlns:(\w+)="([^"]+)"', contents))
    for (node_type, predicate), rows in usages.items():
        matches = [
            (-len(uri), prefix, predicate[len(uri) :])
            for prefix, uri in namespaces
            if predicate.startswith(uri)
        ]
        short_name = ":".join(min(matches)[1:]) if matches else None
        yield node_type, predicate, short_name, len(rows), sum(
            row[1] for row in rows
        ), len(dict(rows))


def _uri(tag: str) -> str:
    return re.sub("[{}]", "", tag)


def stream_catalog_upsert(folder):
    sorted_records = sorted(
        _extract_book_records(folder), key=lambda record: (record[2], record[1])
    )
    return {
        book: (
            book,
            path,
            fetched_at,
            *(sorted(metadata[field]) for field in ("title", "language", "subject")),
        )
        for book, path, fetched_at, metadata in sorted_records
    }.values()


def catalog_refresh_merge(folder):
    existing_rows = set(read_rows(folder, "catalog_rows"))
    incoming_rows = catalog_collate(folder)
    existing_books, incoming_books = (
        {row[0] for row in rows} for rows in (existing_rows, incoming_rows)
    )
    unchanged_rows = [
        (*row, "kept") for row in existing_rows if row[0] not in incoming_books
    ]
    return unchanged_rows + [
        (*row, "replaced" if row[0] in existing_books else "added")
        for row in incoming_rows
    ]


def acquire_corpus(folder):
    codes = dict(read_rows(folder, "subject_codes"))
    texts = select_mirror_books(folder)
    subject_parts = defaultdict(set)
    titles = defaultdict(set)
    english_books = set()
    for uri, title, _, language, _, subject in catalog_collate(folder):
        if re.fullmatch("[0-9]{1,18}", raw_id := uri.split("/")[-1]):
            subject_parts[int(raw_id)] |= set(
                re.split(r"\s+--\s+", subject or "", flags=re.ASCII)
            ) - {""}
            titles[int(raw_id)].add(re.sub("\r?\n", ": ", title))
            english_books |= {int(raw_id)} if language == "en" else set()
    counts = Counter(
        codes.get(part, part) for parts in subject_parts.values() for part in parts
    )
    threshold = round(np.quantile(list(counts.values()) or [0], 0.995), 9)
    for book in english_books:
        labels = sorted(
            name
            for part in subject_parts[book]
            if counts[name := codes.get(part, part)] > threshold
        )
        if labels:
            yield book, min(titles[book]), max(
                labels, key=counts.get
            ), labels, *texts.get(book, (None, None))[:2]
