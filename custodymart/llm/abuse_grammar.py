"""A grammar for abusive clauses, composed of five weighted finite-state transducers over word classes.

The first two detect insults and threats and emit ``ABUSE`` or ``THREAT``. The other three weight these by
context: higher when targeted at someone, much lower when negated, quoted or in reported speech.
"""

from __future__ import annotations

from enum import IntEnum
from functools import reduce

from custodymart.llm.transducers import Transducer, compose, build_transducer

Symbol = IntEnum(
    "Symbol",
    "WORD STOP PAUSE QUOTE INSULT HARM DOOM INTENT TARGET NEGATION REPORT ABUSE THREAT",
    start=0,
)

# The words of each class in English, German, French and Spanish. Contractions are split at the apostrophe.
# The insults are a seed list that training extends.
LEXICON = {
    Symbol.STOP: '. ." .” .»',
    Symbol.PAUSE: ", : ( ) — but aber sondern mais pero sino",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.INSULT: "idiot idiots moron morons imbecile stupid loser losers scum scumbag bastard asshole dumbass "
    "pathetic worthless vollidiot trottel dummkopf abschaum arschloch imbécile crétin connard abruti salaud "
    "idiota imbécil estúpido gilipollas escoria",
    Symbol.HARM: "kill murder hurt stab shoot strangle lynch torture töte töten erschieße tuer égorger matar apuñalar",
    Symbol.DOOM: "die killed shot hanged suffer sterben verrecken umbringen mourir crever morir",
    Symbol.INTENT: "will ll gonna going should must deserve deserves werde wirst sollst vais vas dois voy mereces",
    Symbol.TARGET: "you your yourself yourselves he she him her they them dich dir euch bist tu toi vous eres usted",
    Symbol.NEGATION: "not no never nobody don doesn didn isn aren wasn weren won wouldn ain cannot "
    "nicht nie niemals kein keine pas jamais nunca nadie",
    Symbol.REPORT: "said says wrote called calls calling told quoted shouted reported "
    "sagte schrieb nannte dit écrit traité dijo escribió llamó",
}

PILED_UP = 1.25
BARE_THREAT = 1.5
DECLARED_THREAT = 3.0
AIMED, NEGATED, REPORTED = 1.5, 0.1, 0.2
# Scope of each word class: the number of following words it applies to.
INTENT_REACH = 4
HARM_REACH = 2
TARGET_REACH = 4
NEGATION_REACH = 6


def build_abuse_transducer() -> Transducer:
    num_symbols = len(Symbol)
    transducers = (
        build_transducer(num_symbols, False, _insult_rule),
        build_transducer(num_symbols, (0, 0, 0), _threat_rule),
        build_transducer(
            num_symbols,
            False,
            _target_rule,
            final=lambda aimed: AIMED if aimed else 1.0,
        ),
        build_transducer(num_symbols, 0, _negation_rule),
        build_transducer(num_symbols, (False, False), _reported_speech_rule),
    )
    return reduce(compose, transducers)


def _insult_rule(after_insult: bool, symbol: int) -> tuple[bool, int, float]:
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, PILED_UP if after_insult else 1.0
    return False, symbol, 1.0


def _threat_rule(
    reach: tuple[int, int, int], symbol: int
) -> tuple[tuple[int, int, int], int, float]:
    """Detect harm aimed at a target ("will hurt you") or wished on one ("you should die"), not "kill the process"."""
    intent, harm, target = reach
    if (symbol == Symbol.TARGET and harm) or (
        symbol == Symbol.DOOM and intent and target
    ):
        return (0, 0, 0), Symbol.THREAT, DECLARED_THREAT if intent else BARE_THREAT
    if symbol == Symbol.PAUSE:
        return (0, 0, 0), symbol, 1.0
    intent = INTENT_REACH if symbol == Symbol.INTENT else max(intent - 1, 0)
    harm = HARM_REACH if symbol == Symbol.HARM else max(harm - 1, 0)
    target = TARGET_REACH if symbol == Symbol.TARGET else max(target - 1, 0)
    return (intent, harm, target), symbol, 1.0


def _target_rule(aimed: bool, symbol: int) -> tuple[bool, int, float]:
    return aimed or symbol in (Symbol.TARGET, Symbol.THREAT), symbol, 1.0


def _negation_rule(reach: int, symbol: int) -> tuple[int, int, float]:
    if symbol == Symbol.NEGATION:
        return NEGATION_REACH, symbol, 1.0
    weight = NEGATED if reach and symbol in (Symbol.ABUSE, Symbol.THREAT) else 1.0
    return 0 if symbol == Symbol.PAUSE else max(reach - 1, 0), symbol, weight


def _reported_speech_rule(
    state: tuple[bool, bool], symbol: int
) -> tuple[tuple[bool, bool], int, float]:
    is_reported, is_quoted = state
    weight = (
        REPORTED
        if (is_reported or is_quoted) and symbol in (Symbol.ABUSE, Symbol.THREAT)
        else 1.0
    )
    return (
        (is_reported or symbol == Symbol.REPORT, is_quoted != (symbol == Symbol.QUOTE)),
        symbol,
        weight,
    )
