"""Format conversations as training text with a loss mask, using only Spark SQL.

Text that contains a control string could end its turn early or inject another. To prevent this, each turn is rendered,
parsed with the template and compared with its source, with stricter escaping applied until it round-trips. Safe text
is left unchanged. The assembled conversation then goes through the same round-trip check.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopclock.llm.texts import bind, sanitize_text
from stopclock.operators.skew import broadcast_if_small
from stopclock.sources.storage import materialize


def _regex_literal(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _escape_character(character: str) -> str:
    return f"&#{ord(character)};"


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format whose grammar is zero or more turns of ``open role separator LF text close LF``.

    Rendered roles and texts must not contain a control string: one of the three delimiters, or one of the ``reserved``
    strings that tokenizers treat as special tokens. The ampersand and the first character of any control string can
    be escaped as a numeric character reference, such as ``&#60;``.
    """

    open: str = "<|"
    separator: str = "|>"
    close: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&#;\d\n][^&]*", control) for control in self.controls
        ):
            raise ValueError(
                "A control string must not be empty, hold '&', or begin with '#', ';', a digit or LF"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.open, self.separator, self.close, *self.reserved

    @property
    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    @property
    def escapes(self) -> Sequence[Callable[[Column], Column]]:
        """Escaping strategies for a role or text, from least to most strict. The last one always round-trips."""
        return (lambda content: content), self._escape_controls, self._escape_everything

    def _escape_controls(self, content: Column) -> Column:
        for prefix in self._leads:
            suffixes = "|".join(
                _regex_literal(control[1:])
                for control in self.controls
                if control[0] == prefix
            )
            content = F.regexp_replace(
                content,
                f"{_regex_literal(prefix)}(?={suffixes})",
                _escape_character(prefix),
            )
        return content

    def _escape_everything(self, content: Column) -> Column:
        for character in ["&", *self._leads]:
            content = F.replace(
                content, F.lit(character), F.lit(_escape_character(character))
            )
        return content

    def unescape(self, content: Column) -> Column:
        for character in [*self._leads, "&"]:
            content = F.replace(
                content, F.lit(_escape_character(character)), F.lit(character)
            )
        return content

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(
            F.lit(self.open),
            role,
            F.lit(f"{self.separator}\n"),
            text,
            F.lit(f"{self.close}\n"),
        )

    def parse(self, formatted: Column) -> Column:
        """Return the unescaped ``role`` and ``text`` of each turn, stopping at the first syntax error."""
        # A field matches up to the next control string without backtracking, so every input has a single parse.
        plain = f"[^{_regex_literal(''.join(self._leads))}]*+"
        field = f"(?>({plain}.*?)(?={'|'.join(map(_regex_literal, self.controls))}))"
        turn_regex = F.lit(
            rf"(?s)\G{_regex_literal(self.open)}{field}{_regex_literal(self.separator)}\n{field}{_regex_literal(self.close)}\n"
        )
        roles, texts = (
            F.regexp_extract_all(formatted, turn_regex, group) for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: _turn_struct(self.unescape(role), self.unescape(text)),
        )


def _render_with_minimal_escaping(
    template: ChatTemplate, role: Column, text: Column
) -> Column:
    """Return the least-escaped rendering of a turn that round-trips, along with its escaping ``level``."""

    def try_render(level: int, escape: Callable[[Column], Column]) -> Column:
        def check_round_trip(rendered: Column) -> Column:
            text_length = F.length(escape(text))
            result = F.struct(
                rendered.alias("piece"),
                text_length.alias("chars"),
                F.lit(level).alias("level"),
            )
            return F.when(
                template.parse(rendered) == F.array(_turn_struct(role, text)), result
            )

        return bind(template.render(escape(role), escape(text)), check_round_trip)

    return F.coalesce(
        *(try_render(level, escape) for level, escape in enumerate(template.escapes))
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text with loss spans.

    The output columns are ``conv_id``, ``part``, ``is_split``, ``formatted``, ``loss_spans`` and ``escaped_turns``.
    Each span holds the ``start`` and ``end`` offsets, in code points of ``formatted``, of a text whose role is in
    ``loss_roles``. Each part covers ``turns_per_part`` turn numbers, so very long conversations are split across rows
    and tasks. Concatenating the parts in order gives the full conversation.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), then by role and text; duplicate
    rows are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    df = turns.select(
        "conv_id",
        F.floor(turn_number / turns_per_part).alias("part"),
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    conv_key = F.xxhash64("conv_id").alias("conversation")
    split_flags = df.groupBy(conv_key).agg(
        (F.min("part") < F.max("part")).alias("is_split")
    )
    split_convs = broadcast_if_small(materialize(split_flags.filter("is_split")))
    # Render after repartitioning so that only one copy of each text is shuffled.
    df = df.repartition("conv_id", "part").select(
        "*",
        F.inline(
            F.array(
                _render_with_minimal_escaping(template, F.col("role"), F.col("text"))
            )
        ),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    cumulative_length = F.sum(F.length("piece")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    parts = (
        df.withColumn("end", cumulative_length - len(f"{template.close}\n"))
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("end", "chars", "piece", "role", "text"))
            ).alias("turns"),
            F.count_if(F.col("level") > 0).alias("escaped_turns"),
        )
    )

    def assert_round_trip(formatted: Column) -> Column:
        expected = F.transform(
            "turns", lambda turn: _turn_struct(turn["role"], turn["text"])
        )
        message = F.format_string(
            "Conversation %s does not read back: the template is ambiguous", "conv_id"
        )
        return F.when(template.parse(formatted) == expected, formatted).otherwise(
            F.raise_error(message)
        )

    loss_spans = F.transform(
        F.filter("turns", lambda turn: turn["role"].isin(list(loss_roles))),
        lambda turn: F.struct(
            (turn["end"] - turn["chars"]).alias("start"), turn["end"].alias("end")
        ),
    )
    formatted = bind(F.array_join("turns.piece", ""), assert_round_trip).alias(
        "formatted"
    )
    parts = (
        parts.select("*", conv_key)
        .join(split_convs, "conversation", "left")
        .fillna({"is_split": False})
    )
    return parts.select(
        "conv_id",
        "part",
        "is_split",
        formatted,
        loss_spans.alias("loss_spans"),
        "escaped_turns",
    )


def audit_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute per-conversation counts and checksums of ``format_chats`` output to validate against the source.

    The metrics are ``n_turns``; ``turns_sha256`` over role, LF, text, LF of each parsed turn; ``loss_chars`` and
    ``loss_sha256`` of the unescaped text under the loss mask; and ``formatted_chars``. Text is shuffled again only for
    split conversations: SHA-256 cannot be combined from partial hashes, so each of them must fit in a single row.
    """

    def extract_span(span: Column) -> Column:
        return template.unescape(
            F.substring("formatted", span["start"] + 1, span["end"] - span["start"])
        )

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def compute_digests(transcript: Column, loss_text: Column) -> Column:
        return F.struct(
            F.sha2(transcript, 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
        )

    transcript = F.array_join(F.transform("turns", serialize_turn), "").alias("said")
    loss_text = F.array_join(F.transform("loss_spans", extract_span), "").alias(
        "learned"
    )
    split_digests = compute_digests(
        F.array_join("pieces.said", ""), F.array_join("pieces.learned", "")
    )
    return (
        parts.withColumn("turns", template.parse(F.col("formatted")))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.max(
                F.when(~F.col("is_split"), compute_digests(transcript, loss_text))
            ).alias("digests"),
            F.sort_array(
                F.collect_list(
                    F.when(F.col("is_split"), F.struct("part", transcript, loss_text))
                )
            ).alias("pieces"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
        .withColumn("digests", F.coalesce("digests", split_digests))
        .select("conv_id", "n_turns", "digests.*", "formatted_chars")
    )
