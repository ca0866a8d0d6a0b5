"""Format conversations of typed content parts as training text, using Spark built-in functions.

A turn is ``<|im_start|>role``, a newline, its content, ``<|im_end|>`` and a newline. Text parts
are escaped to prevent marker injection. Every other part is replaced by a placeholder and listed
as an attachment with its URI and the number of tokens it will expand to.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from landfall.functions.sql import Sql, let, literal, literals, aliased_columns, struct
from landfall.llm.batches import text_or_empty, with_struct_fields
from landfall.operators.evaluation import evaluate_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: bigint, height: bigint, seconds: double, pages: bigint>"
)

_EMPTY_SEGMENTS = "CAST(array() AS array<struct<type string, text string, uri string, tokens bigint>>)"


def escape_markers(text: Sql) -> Sql:
    r"""Escape ``<|`` as ``<\|``, ``<\|`` as ``<\\|`` and so on, leaving other text unchanged."""
    return rf"regexp_replace({text}, r'<(?=\\*+\|)', r'<\\')"


def unescape_markers(text: Sql) -> Sql:
    return rf"regexp_replace({text}, r'<\\(?=\\*+\|)', '<')"


@dataclass(frozen=True)
class PartVisitor:
    """Defines the rendered text and token count for each content part type.

    Override a ``visit_`` method to support another model. An unknown size defaults to one tile,
    second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Sql) -> Sql:
        """Return a struct of ``type``, ``text``, ``uri`` and ``tokens``. A null type means text."""
        return f"""CASE coalesce({part}.type, 'text')
            WHEN 'text' THEN {self.visit_text(part)}
            WHEN 'image' THEN {self.visit_image(part)}
            WHEN 'audio' THEN {self.visit_audio(part)}
            WHEN 'document' THEN {self.visit_document(part)}
            ELSE {self.visit_other(part)} END"""

    def visit_text(self, part: Sql) -> Sql:
        return _text_segment(f"coalesce({part}.text, '')")

    def visit_image(self, part: Sql) -> Sql:
        tiles_x, tiles_y = (
            f"greatest(ceil({part}.{dim} / {self.tile_pixels}), 1)"
            for dim in ("width", "height")
        )
        return self.placeholder(
            part, "image", f"{tiles_x} * {tiles_y} * {self.tokens_per_tile}"
        )

    def visit_audio(self, part: Sql) -> Sql:
        tokens = f"ceil(coalesce({part}.seconds, 1) * {self.tokens_per_second})"
        return self.placeholder(part, "audio", f"greatest({tokens}, 1)")

    def visit_document(self, part: Sql) -> Sql:
        tokens = f"greatest({part}.pages, 1) * {self.tokens_per_page}"
        return self.placeholder(part, "document", tokens)

    def visit_other(self, part: Sql) -> Sql:
        return self.placeholder(part, "attachment", "1")

    @staticmethod
    def placeholder(part: Sql, name: str, tokens: Sql) -> Sql:
        text = literal(f"<|{name}|>")
        return struct(
            type=f"{part}.type",
            text=text,
            uri=f"{part}.uri",
            tokens=f"bigint({tokens})",
        )


def _text_segment(text: Sql) -> Sql:
    return struct(type="'text'", text=text, uri="string(NULL)", tokens="0L")


def _build_segments(parts: Sql, visitor: PartVisitor) -> Sql:
    """Convert parts to segments. Adjacent texts merge before escaping, as a marker may span them."""
    merged_text = _text_segment("element_at(_done, -1).text || _piece.text")
    segments = f"""aggregate(
        transform({parts}, _part -> {visitor.visit("_part")}), {_EMPTY_SEGMENTS},
        (_done, _piece) -> IF(
            _piece.type = 'text' AND try_element_at(_done, -1).type = 'text',
            slice(_done, 1, size(_done) - 1) || array({merged_text}),
            _done || array(_piece)))"""
    escaped = (
        f"IF(_run.type = 'text', {_text_segment(escape_markers('_run.text'))}, _run)"
    )
    return f"coalesce(transform({segments}, _run -> {escaped}), {_EMPTY_SEGMENTS})"


def with_text_parts(messages: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``parts`` column that wraps each plain-text message in a single text part."""
    part = struct(type="'text'", text=text_or_empty(text))
    return with_struct_fields(
        messages, *aliased_columns(message=struct(parts=f"array({part})"))
    )


def render_turns(
    messages: DataFrame, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Return each message as a ``rendered`` turn, with its segment offsets in ``pieces``.

    This needs no shuffle, so it also works for conversations that are too long for a single row.
    """
    schema = StructType(
        [messages.select(name).schema[0] for name in ("conv_id", "turn")]
    )
    for field in StructType.fromDDL(f"role string, parts array<{PART_SCHEMA}>"):
        schema.add(field)
    typed = messages.select(*schema.names).to(schema)
    header = rf"{literal(TURN_START)} || url_encode(coalesce(role, '')) || '\n'"
    turns = evaluate_once(
        typed, header=header, pieces=_build_segments("parts", visitor)
    )

    def start_offset(length_func: str) -> Sql:
        add_length = f"(_sum, _earlier) -> _sum + {length_func}(_earlier.text)"
        return f"aggregate(slice(pieces, 1, _at), bigint({length_func}(header)), {add_length})"

    segment_span = struct(
        type="_piece.type",
        uri="_piece.uri",
        tokens="_piece.tokens",
        start=start_offset("length"),
        length="length(_piece.text)",
        byte_start=start_offset("octet_length"),
        byte_length="octet_length(_piece.text)",
    )
    return turns.selectExpr(
        "conv_id",
        "turn",
        "role",
        f"header || array_join(pieces.text, '') || {literal(TURN_END)} AS rendered",
        f"transform(pieces, (_piece, _at) -> {segment_span}) AS pieces",
    )


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    learned_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Build one training example per ``conv_id`` from rows of ``turn``, ``role`` and ``parts``.

    Parts may omit unused fields of :data:`PART_SCHEMA`. The result has ``n_turns``, the
    ``formatted`` text, ``loss_spans`` covering the text of ``learned_roles``, the ordered
    ``attachments`` and their total ``attachment_tokens``. Offsets are zero-based, in code points
    or bytes.

    A null role, text or parts list is treated as empty; null ids form one conversation; null turns
    sort last. Ties are broken by role and content, and duplicate rows become duplicate turns. Texts
    are never truncated, empty input gives empty output and other columns are ignored. Turns are
    rendered map-side and shuffled once. Each conversation is stored in a single value, so its text
    must be under 2 GB; :func:`format_sections` handles conversations of any length.
    """
    window_spec = "PARTITION BY conv_id ORDER BY turn NULLS LAST, rendered, pieces"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    turns = render_turns(messages, visitor).selectExpr(
        "*",
        f"coalesce(sum(length(rendered)) {over_preceding}, 0) AS start",
        f"coalesce(sum(octet_length(rendered)) {over_preceding}, 0) AS byte_start",
    )

    def select_segments(condition: Sql, **fields: Sql) -> Sql:
        return f"transform(filter(pieces, _p -> {condition}), _p -> {struct(**fields)})"

    turn = struct(
        start="start",
        rendered="rendered",
        loss_spans=select_segments(
            f"_p.type = 'text' AND _p.length > 0 AND role IN ({literals(learned_roles)})",
            start="start + _p.start",
            length="_p.length",
            byte_start="byte_start + _p.byte_start",
            byte_length="_p.byte_length",
        ),
        attachments=select_segments(
            "_p.type != 'text'",
            turn="turn",
            type="_p.type",
            uri="_p.uri",
            start="start + _p.start",
            tokens="_p.tokens",
        ),
    )
    conversations = turns.groupBy("conv_id").agg(
        *aliased_columns(turns=f"sort_array(collect_list({turn}))")
    )
    tokens = (
        "aggregate(flatten(turns.attachments), 0L, (_sum, _one) -> _sum + _one.tokens)"
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "array_join(turns.rendered, '') AS formatted",
        "flatten(turns.loss_spans) AS loss_spans",
        "flatten(turns.attachments) AS attachments",
        f"{tokens} AS attachment_tokens",
    )


def format_sections(
    messages: DataFrame, turns_per_section: int, **options
) -> DataFrame:
    """Like :func:`format_conversations`, but build one example per ``section`` of a conversation.

    Section 0 holds turns ``[0, turns_per_section)``, and so on; null turns form a final, null
    section. Sections are distributed across tasks, so the input may be arbitrarily skewed by
    conversation. Concatenating their texts in order gives the full conversation. Offsets are
    relative to the start of each section.
    """
    if turns_per_section < 1:
        raise ValueError(f"a section needs at least one turn, not {turns_per_section}")
    key = struct(conv_id="conv_id", section=f"floor(turn / {turns_per_section})")
    sections = messages.selectExpr(f"{key} AS conv_id", "turn", "role", "parts")
    return format_conversations(sections, **options).selectExpr(
        "conv_id.*", "* EXCEPT (conv_id)"
    )


def parse_turns(formatted: Sql) -> Sql:
    """Parse a formatted conversation into the ``role`` and unescaped ``text`` of each turn."""
    turns = f"array_remove(split({formatted}, {literal(rf'\Q{TURN_END}\E')}), '')"
    role_and_text = rf"split(substring(_turn, {len(TURN_START) + 1}), '\n', 2)"
    turn = struct(role="url_decode(_halves[0])", text=unescape_markers("_halves[1]"))
    return f"transform({turns}, _turn -> {let('_halves', role_and_text, turn)})"


def extract_loss_texts(formatted: Sql, loss_spans: Sql) -> Sql:
    """Extract the unescaped text of each span in the loss mask."""
    text = unescape_markers(
        "string(substring(_bytes, int(_span.byte_start) + 1, _span.byte_length))"
    )
    return let(
        "_bytes", f"binary({formatted})", f"transform({loss_spans}, _span -> {text})"
    )
