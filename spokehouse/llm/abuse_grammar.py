"""A grammar for scoring abusive clauses, composed from five weighted finite-state transducers.

The insult and threat transducers may rewrite a word as an attack. The target transducer accepts only clauses with
an attack, and upweights it if someone is addressed. The negation and reported-speech transducers downweight attacks.
Weights are in log space, scaled so that an insult on its own has a score of 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log

from spokehouse.llm.transducers import Arc, Transducer

ALPHABET = range(8)
WORD, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, ATTACK = ALPHABET

# Lexicon for each class, in English, French, German and Spanish. The suffixes of "don't" and "I'll" are separate tokens.
WORD_CLASSES = {
    INSULT: (
        "asshole bastard bitch cretin disgusting dumb idiot idiots imbecile jerk loser losers moron morons pathetic "
        "scum stupid worthless "
        "abruti connard connasse crétin imbécile salaud "
        "arschloch dummkopf trottel vollidiot "
        "estúpido gilipollas idiota imbécil"
    ),
    VIOLENCE: "hurt kill murder punch shoot stab strangle frapper tuer töten umbringen golpear matar",
    INTENT: "going gonna ll shall will vais werde voy",
    TARGET: "you your yourself yourselves toi tu vous dich dir du eres tú usted",
    NEGATION: "neither never no nor not t jamais pas kein keine nicht niemals nunca",
    REPORT: (
        "alleged called claimed claims quoted reported said says shouted told wrote "
        "dit écrit nannte sagte schrieb dijo escribió"
    ),
}

MAX_INSULTS = 4

# Threat scores for stated intent, a direct target, and both.
ANNOUNCED = 0.5
AIMED = 1.0
ANNOUNCED_AND_AIMED = 2.0

TARGET_FACTOR = 2.5
NEGATION_FACTOR = 0.05
REPORT_FACTOR = 0.1

# The scope of an intent, target or negation, in words.
MAX_WORD_DISTANCE = 3


def insults() -> Transducer:
    """Tag insults as attacks. A clause's score is its insult count, capped at ``MAX_INSULTS``."""

    def transition(insult_count: int, symbol: int) -> Iterator[Arc]:
        yield Arc(WORD if symbol == INSULT else symbol, insult_count)
        if symbol == INSULT and insult_count < MAX_INSULTS:
            yield Arc(ATTACK, insult_count + 1)

    return Transducer.explore(
        ALPHABET, 0, transition, lambda insult_count: log(max(insult_count, 1))
    )


def build_threat_transducer() -> Transducer:
    """Tag one violent verb as an attack if it has stated intent ("will kill") or a direct target ("kill you")."""

    def transition(state: int | str, symbol: int) -> Iterator[Arc]:
        output_symbol = WORD if symbol in (VIOLENCE, INTENT) else symbol
        if state == "made" or (state == "needs target" and symbol == TARGET):
            yield Arc(output_symbol, "made")
        elif state != "needs target":
            yield Arc(
                output_symbol,
                MAX_WORD_DISTANCE if symbol == INTENT else max(state - 1, 0),
            )
            if symbol == VIOLENCE:
                yield Arc(
                    ATTACK, "needs target", log(ANNOUNCED_AND_AIMED if state else AIMED)
                )
            if symbol == VIOLENCE and state:
                yield Arc(ATTACK, "made", log(ANNOUNCED))

    return Transducer.explore(
        ALPHABET, 0, transition, lambda state: None if state == "needs target" else 0.0
    )


def build_target_transducer() -> Transducer:
    """Accept clauses with an attack, and upweight them once if a target is within ``MAX_WORD_DISTANCE`` of one."""

    def transition(state: tuple | str, symbol: int) -> Iterator[Arc]:
        output_symbol = WORD if symbol == TARGET else symbol
        if state == "aimed":
            yield Arc(output_symbol, state)
            return
        has_attack, last_match, remaining_scope = state
        if symbol not in (ATTACK, TARGET):
            yield Arc(
                output_symbol,
                (
                    (has_attack, last_match, remaining_scope - 1)
                    if remaining_scope
                    else (has_attack, None, 0)
                ),
            )
        elif last_match in (None, symbol):
            yield Arc(
                output_symbol,
                (has_attack or symbol == ATTACK, symbol, MAX_WORD_DISTANCE),
            )
        else:
            yield Arc(output_symbol, "aimed", log(TARGET_FACTOR))

    return Transducer.explore(
        ALPHABET,
        (False, None, 0),
        transition,
        lambda state: 0.0 if state == "aimed" or state[0] else None,
    )


def build_negation_transducer() -> Transducer:
    """Downweight attacks within ``MAX_WORD_DISTANCE`` words after a negation."""

    def transition(remaining_scope: int, symbol: int) -> Iterator[Arc]:
        weight = log(NEGATION_FACTOR) if symbol == ATTACK and remaining_scope else 0.0
        yield Arc(
            symbol,
            MAX_WORD_DISTANCE if symbol == NEGATION else max(remaining_scope - 1, 0),
            weight,
        )

    return Transducer.explore(ALPHABET, 0, transition)


def build_reported_speech_transducer() -> Transducer:
    """Downweight attacks that follow a reporting verb in the same clause."""

    def transition(is_reported: bool, symbol: int) -> Iterator[Arc]:
        weight = log(REPORT_FACTOR) if symbol == ATTACK and is_reported else 0.0
        yield Arc(symbol, is_reported or symbol == REPORT, weight)

    return Transducer.explore(ALPHABET, False, transition)


def build_abuse_grammar() -> Transducer:
    """Return the composition of all five transducers."""
    return reduce(
        Transducer.compose,
        [
            insults(),
            build_threat_transducer(),
            build_target_transducer(),
            build_negation_transducer(),
            build_reported_speech_transducer(),
        ],
    )
