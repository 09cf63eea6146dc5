"""Chat formatting with round-trip validation, using only built-in Spark functions.

Text containing a control token could end its turn early or inject another. To prevent this, each
turn is rendered, parsed and compared with its source at increasing escape levels until the two
match. Content that needs no escaping is left unchanged.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `separator`, text and `closing`.

    These delimiters and the `reserved` tokens must not appear unescaped in the role or text.
    Escaping inserts a backslash after the first character; tokens that already look escaped get
    an additional backslash.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self._controls}
        for token in self._controls:
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} must have two characters or more, no backslash, "
                    "and no control string's first character after its own"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn. The role and text must already be escaped as needed."""
        return concat(
            lit(self.opening), role, lit(self.separator), text, lit(self.closing)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse turns into unescaped `role` and `text`, stopping at the first malformed turn."""
        first_chars = re.escape("".join(sorted({token[0] for token in self._controls})))
        token_pattern = "|".join(map(re.escape, self._controls))
        # Possessive quantifiers never backtrack, so parsing is unambiguous and takes linear time.
        content_pattern = (
            f"((?:[^{first_chars}]++|(?!{token_pattern})[{first_chars}])*+)"
        )
        delimiters = map(re.escape, (self.opening, self.separator, self.closing))
        turn_pattern = lit(r"\G" + content_pattern.join(delimiters))
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: _turn_struct(self.unescape(role), self.unescape(text)),
        )

    def escapes(self, content: Column) -> list[Column]:
        """Return the content at each escape level.

        Level 0 is unchanged, level 1 escapes control tokens, and level 2 also escapes tokens that
        already look escaped.
        """
        return [
            content,
            regexp_replace(content, self._initial_before(""), r"$1\\"),
            regexp_replace(content, self._initial_before(r"\\*+"), r"$1\\"),
        ]

    def unescape(self, content: Column) -> Column:
        """Remove one backslash from each escaped control token."""
        return regexp_replace(content, self._initial_before(r"\\++") + r"\\", "$1")

    def _initial_before(self, backslash_pattern: str) -> str:
        """A pattern for the first character of a control string with `backslashes` after it."""
        alternatives = (
            f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
            for token in self._controls
        )
        return f"({'|'.join(alternatives)})"


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
) -> DataFrame:
    """Return one row per `conv_id` with `formatted` text, `loss_spans` and an `n_escaped` count.

    Each span is the `start` and `length`, in UTF-8 bytes, of one `target_role` message. Turns are
    ordered by `turn` with nulls last, then by role and text. A null role or text is treated as
    empty, duplicate rows are kept as separate turns, and rows with a null id form one conversation.
    Other columns are ignored. Each conversation must fit in a single string; `format_turns` has no
    such limit.
    """
    sort_cols = [col("turn").asc_nulls_last(), "role", "text"]
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    text_end = col("end") - len(template.closing.encode())
    span = struct(
        (text_end - col("text_bytes")).alias("start"), col("text_bytes").alias("length")
    )
    sorted_turns = sort_array(collect_list(struct("end", "formatted")))
    return (
        format_turns(turns, template)
        .withColumn("end", F.sum(octet_length("formatted")).over(running_window))
        .groupBy("conv_id")
        .agg(
            array_join(sorted_turns["formatted"], "").alias("formatted"),
            sort_array(collect_list(when(col("role") == target_role, span))).alias(
                "loss_spans"
            ),
            count_if(col("escape_level") > 0).alias("n_escaped"),
        )
    )


def format_turns(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render each turn as `formatted`, using the lowest `escape_level` that round-trips.

    Also returns `conv_id`, `turn`, `role`, `text` and `text_bytes` (the size of the escaped text).
    Requires no shuffle. Turns that parse individually also parse when concatenated.
    """
    content_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    role, text = col("role"), col("text")

    def try_format(level: int, escaped_role: Column, escaped_text: Column) -> Column:
        formatted = template.render(escaped_role, escaped_text)
        result = struct(
            formatted.alias("formatted"),
            octet_length(escaped_text).alias("text_bytes"),
            lit(level).alias("escape_level"),
        )
        return when(
            template.parse(formatted) == array(_turn_struct(role, text)), result
        )

    escape_levels = enumerate(zip(template.escapes(role), template.escapes(text)))
    candidates = [try_format(level, *escaped) for level, escaped in escape_levels]
    validated = coalesce(
        *candidates, raise_error("a turn does not survive the round trip")
    )
    return turns.select("conv_id", "turn", *content_cols).select(
        "*", inline(array(validated))
    )


def masked_text(
    formatted: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""

    def extract_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda span: template.unescape(
                substring(data, (span["start"] + 1).cast("int"), span["length"]).cast(
                    "string"
                )
            ),
        )

    # Bind the binary cast to a lambda variable so it is evaluated once rather than per span.
    return array_join(transform(array(formatted.cast("binary")), extract_spans)[0], "")


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
