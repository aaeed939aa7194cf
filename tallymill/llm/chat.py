"""Chat formatting by prefix-target expansion, using only DataFrame expressions.

An example is ``<s>`` followed by turns, each formatted as ``<|role|>``, a newline, the text and ``</s>``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END_OF_TURN = "<s>", "</s>"
ROLE_OPEN, ROLE_CLOSE = "<|", "|>\n"
TRAINED_ROLE = "assistant"

# Matches the first character of a control token: this template's tokens and other templates' instruction markers.
# Backslashes may follow it, so input that already looks escaped is escaped again and stays distinct from a real escape.
_CONTROL_TOKEN_PREFIX = r"(<(?=\\*+(?:/?s>|\|))|\[(?=\\*+/?INST\]))"


def escape_control_tokens(text: Column) -> Column:
    """Escape each control token by inserting a backslash, as in ``<\\/s>``. All other text is unchanged."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PREFIX, r"$1\\")


def unescape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_PREFIX + r"\\", "$1")


def expand_replies(
    conversations_df: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per assistant turn: the conversation through that reply, with loss on the reply only.

    Returns ``conv_id``, ``n_turns``, ``text``, the reply's code-point offsets ``loss_start`` and ``loss_stop``
    (0-based, end-exclusive), and ``is_whole``, which flags the example containing all turns. Turns after the last reply
    are dropped, unless ``keep_unanswered`` adds an example for them with an empty loss range and ``trainable`` false.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text; duplicate rows count as separate
    turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and extra
    columns are ignored. A single shuffle moves each turn once. Each conversation is aggregated into one row only
    because its last example must contain all of it.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turns_df = conversations_df.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    header = F.concat(F.lit(ROLE_OPEN), F.url_encode("role"), F.lit(ROLE_CLOSE))
    body = escape_control_tokens(F.col("text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    turn_offsets_df = turns_df.select(
        "conv_id",
        header.alias("header"),
        body.alias("body"),
        (F.col("role") == TRAINED_ROLE).alias("reply"),
        F.row_number().over(turn_window).alias("n_turns"),
        (
            len(BEGIN)
            + F.sum(F.length(header) + F.length(body) + len(END_OF_TURN)).over(
                cumulative_window
            )
        ).alias("stop"),
    )

    formatted_turn = F.struct(
        "n_turns", F.concat("header", "body", F.lit(END_OF_TURN)).alias("text")
    )
    turn_boundary = F.struct(
        "n_turns", "stop", "reply", F.length("body").alias("chars")
    )
    last_turn = F.max(turn_boundary)
    transcripts_df = turn_offsets_df.groupBy("conv_id").agg(
        F.concat_ws(
            "", F.lit(BEGIN), F.sort_array(F.collect_list(formatted_turn))["text"]
        ).alias("transcript"),
        F.collect_list(F.when(F.col("reply"), turn_boundary)).alias("replies"),
        F.when(F.lit(keep_unanswered) & ~last_turn["reply"], last_turn).alias(
            "unanswered"
        ),
        last_turn["n_turns"].alias("all_turns"),
    )
    example_boundaries = F.array_compact(F.array_append("replies", F.col("unanswered")))
    loss_stop = F.col("stop") - len(END_OF_TURN)
    return transcripts_df.select(
        "conv_id", "transcript", "all_turns", F.inline(example_boundaries)
    ).select(
        "conv_id",
        F.col("n_turns").cast("bigint"),
        F.left("transcript", F.col("stop").cast("int")).alias("text"),
        (loss_stop - F.when(F.col("reply"), F.col("chars")).otherwise(0)).alias(
            "loss_start"
        ),
        loss_stop.alias("loss_stop"),
        F.col("reply").alias("trainable"),
        (F.col("n_turns") == F.col("all_turns")).alias("is_whole"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, r"\|>\n", 2)
        role = F.url_decode(F.substr(parts[0], F.lit(len(ROLE_OPEN) + 1)))
        return F.struct(
            role.alias("role"), unescape_control_tokens(parts[1]).alias("text")
        )

    turns = F.array_remove(
        F.split(F.substr(text, F.lit(len(BEGIN) + 1)), END_OF_TURN), ""
    )
    return F.transform(turns, parse_turn)


def extract_trained_text() -> Column:
    """Return the original, unescaped text covered by an example's loss mask."""
    start, stop = (F.col(name).cast("int") for name in ("loss_start", "loss_stop"))
    return unescape_control_tokens(F.substr("text", start + 1, stop - start))
