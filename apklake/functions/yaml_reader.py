"""A minimal parser for decoder-generated YAML. Scalars remain strings, so an unquoted ``1.10`` does not become 1.1."""

import re

_NULL_LITERALS = ("~", "null", "Null", "NULL")
# Maps the escape sequences of double-quoted scalars to their characters.
_ESCAPES = dict(
    zip('0abt\tnvfre "/\\N_LP', '\0\a\b\t\t\n\v\f\r\x1b "/\\\x85\xa0\u2028\u2029')
)

_SEPARATOR_LOOKAHEAD = r"(?![^ \t\n])"
_PLAIN_SCALAR_START = r"""(?:[^ \t\n?:,\[\]{}#&*!|>'"%@`-]|[?:-](?=[^ \t\n]))"""
_PLAIN_SCALAR_CONTINUATION = r"(?:[ \t]*+(?:[^ \t\n:#]|:(?=[^ \t\n])|(?<![ \t\n])#))"
_FLOW_SCALAR_CONTINUATION = (
    r"(?:[ \t\n]*+(?:[^ \t\n:#,\[\]{}]|:(?=[^ \t\n,\[\]{}])|(?<![ \t\n])#))"
)
_QUOTED_SCALAR = r"""'(?:[^']|'')*+'|"(?:[^"\\]|\\(?s:.))*+\""""
_WHITESPACE_OR_COMMENTS = re.compile(r"(?:[ \t\n]++|#.*)*+")
_MAPPING_KEY = rf"({_QUOTED_SCALAR}|{_PLAIN_SCALAR_START}{_PLAIN_SCALAR_CONTINUATION}*+)[ \t]*:{_SEPARATOR_LOOKAHEAD}"
_DOCUMENT_MARKER = rf"(?m:^)(?:---|\.\.\.){_SEPARATOR_LOOKAHEAD}"
_NODE_PROPERTY = r"!<[^>\n]*>|[!&][^ \t\n,\[\]{}]*"


def parse_yaml(text: str) -> dict | list | str | None:
    """Parse a single YAML document with LF line endings. Raise ``ValueError`` if it is malformed."""
    parser = _YamlParser(text.removeprefix("\ufeff"))
    parser.take(rf"(?:%.*\n)*---{_SEPARATOR_LOOKAHEAD}")
    try:
        document = parser.node(parent=-1)
    except RecursionError as error:
        raise ValueError("the nesting is too deep") from error
    parser.take(rf"\.\.\.{_SEPARATOR_LOOKAHEAD}")
    parser.expect(r"\Z")
    return document


class _YamlParser:
    def __init__(self, text: str):
        self._text = text
        self._at = 0
        self._anchors = {}
        self._written = ""

    def take(self, pattern: str, after_gap: bool = True) -> re.Match | None:
        if after_gap:
            self._at = _WHITESPACE_OR_COMMENTS.match(self._text, self._at).end()
        if match := re.compile(pattern).match(self._text, self._at):
            self._at = match.end()
        return match

    def expect(self, pattern: str) -> re.Match:
        if not (match := self.take(pattern)):
            raise ValueError(f"unexpected text at character {self._at}")
        return match

    def node(self, parent: int, is_item: bool = False) -> object:
        """Parse the node after a key or dash at indent ``parent``. A block may start mid-line only after a dash."""
        column, starts_line = self._next_column()
        block_allowed = starts_line or is_item
        if (
            block_allowed
            and column >= parent + is_item
            and self.take(f"(?=-{_SEPARATOR_LOOKAHEAD})")
        ):
            items = []
            while (not items or self._continues(column)) and self.take(
                f"-{_SEPARATOR_LOOKAHEAD}"
            ):
                items.append(self.node(column, is_item=True))
            return items
        if starts_line and column <= parent:
            return None
        if block_allowed and self.take(rf"(?={_MAPPING_KEY}|\?{_SEPARATOR_LOOKAHEAD})"):
            entries = [self._entry(column)]
            while self._continues(column):
                entries.append(self._entry(column))
            return dict(entries)
        if node_property := self.take(_NODE_PROPERTY):
            return self._marked(node_property[0], self.node(parent))
        if header := self.take(
            r"([|>])([+-]?)([1-9]?)([+-]?)(?:[ \t]+(?:#.*)?)?(?:\n|\Z)"
        ):
            return self._block_scalar(
                parent, header[1], header[2] or header[4], header[3]
            )
        return self._inline(
            rf"(?:{_PLAIN_SCALAR_CONTINUATION}|(?:[ \t]*\n)++(?!{_DOCUMENT_MARKER}) {{{parent + 1},}}+{_PLAIN_SCALAR_CONTINUATION})"
        )

    def _next_column(self) -> tuple[int, bool]:
        """Return the next token's column (-1 at the end of the document) and whether it is the first on its line."""
        if self.take(rf"\Z|(?={_DOCUMENT_MARKER})"):
            return -1, True
        line_prefix = self._text[self._text.rfind("\n", 0, self._at) + 1 : self._at]
        return len(line_prefix), not line_prefix.strip(" ")

    def _continues(self, indent: int) -> bool:
        return self._next_column() == (indent, True)

    def _entry(self, indent: int) -> tuple[str, object]:
        if self.take(rf"\?{_SEPARATOR_LOOKAHEAD}"):
            key = _as_key(self.node(indent, is_item=True))
            return key, (
                self.node(indent, is_item=True)
                if self._continues(indent) and self.take(f":{_SEPARATOR_LOOKAHEAD}")
                else None
            )
        return _parse_scalar(self.expect(_MAPPING_KEY)[1]), self.node(indent)

    def _inline(self, continuation: str = _FLOW_SCALAR_CONTINUATION) -> object:
        """Parse a flow collection, alias or scalar. ``continuation`` is repeated to match the rest of a plain scalar."""
        if node_property := self.take(_NODE_PROPERTY):
            return self._marked(node_property[0], self._inline())
        if alias := self.take(r"\*([^ \t\n,\[\]{}]+)"):
            if f"&{alias[1]}" not in self._anchors:
                raise ValueError(f"{alias[0]} has no anchor")
            return self._anchors[f"&{alias[1]}"]
        if not (bracket := self.take(r"[\[{]")):
            self._written = self.expect(
                f"{_QUOTED_SCALAR}|{_PLAIN_SCALAR_START}{continuation}*+"
            )[0]
            return (
                None
                if self._written in _NULL_LITERALS
                else _parse_scalar(self._written)
            )
        end_pattern = r"\]" if bracket[0] == "[" else r"\}"
        entries = []
        while not self.take(end_pattern):
            self.take(rf"\?{_SEPARATOR_LOOKAHEAD}")
            key = self._inline()
            entries.append(
                (
                    key,
                    (
                        self._inline()
                        if self.take(":") and not self.take(f"(?=,|{end_pattern})")
                        else None
                    ),
                )
            )
            self.expect(f",|(?={end_pattern})")
        return (
            [key for key, _ in entries]
            if bracket[0] == "["
            else {_as_key(key): value for key, value in entries}
        )

    def _marked(self, node_property: str, value: object) -> object:
        if node_property == "!!str" and value is None:
            return (
                self._written if self._text.endswith(self._written, 0, self._at) else ""
            )
        self._anchors[node_property] = value
        return None if node_property == "!!null" else value

    def _block_scalar(
        self, parent: int, style: str, chomping: str, indent_indicator: str
    ) -> str:
        detected_indent = len(self.take(r"(?=(?: *\n)*+( *))", after_gap=False)[1])
        indent = (
            max(parent, 0) + int(indent_indicator)
            if indent_indicator
            else max(detected_indent, parent + 1, 1)
        )
        lines = self.take(rf"(?: {{{indent}}}.*\n?| *\n)*+", after_gap=False)[0]
        text = re.sub(rf"(?m)^ {{0,{indent}}}", "", lines)
        if style == ">":
            text = re.sub(
                r"(?m)^([^ \t\n].*)\n(\n*)(?=[^ \t\n])",
                lambda match: match[1] + (match[2] or " "),
                text,
            )
        body = text.rstrip("\n")
        return (
            text
            if chomping == "+"
            else body if chomping == "-" or not body else text[: len(body) + 1]
        )


def _as_key(node: object) -> str | None:
    return node if isinstance(node, str) else None


def _parse_scalar(raw: str) -> str:
    """Unquote and unescape a scalar. A single line break folds to a space; a run of n breaks becomes n - 1 newlines."""

    def unescape_or_fold(match: re.Match) -> str:
        token = match[0]
        if "\n" in token:
            return "\n" * (token.count("\n") - 1) or ("" if token[0] == "\\" else " ")
        if token[0] != "\\":
            return token
        return _ESCAPES.get(token[1:]) or chr(min(int(token[2:], 16), 2**21))

    whitespace_pattern = r"[ \t\n]+"
    if raw[0] == '"':
        escape_pattern = (
            r"\\(?:\n[ \t\n]*|x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)"
        )
        text = re.sub(
            f"{escape_pattern}|{whitespace_pattern}", unescape_or_fold, raw[1:-1]
        )
        return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return re.sub(
        whitespace_pattern,
        unescape_or_fold,
        raw[1:-1].replace("''", "'") if raw[0] == "'" else raw,
    )
