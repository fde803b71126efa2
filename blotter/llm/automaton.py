"""Suffix automaton construction and matching statistics for a bounded shard of passages.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text", 1985.
"""

from collections.abc import Iterable, Iterator, Sequence

# For each state: its transitions by symbol, its suffix link, and the length of its longest string.
Automaton = tuple[list[dict], list[int], list[int]]

SEPARATOR = None


def build_automaton(passages: Iterable[Sequence[int]]) -> Automaton:
    """Build an automaton that accepts every substring of any passage, in linear time and space."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]

    def add_state(state_transitions: dict, suffix_link: int, length: int) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    last = 0
    for passage in passages:
        for symbol in (*passage, SEPARATOR):
            state = last
            last = add_state({}, 0, lengths[last] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][symbol]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    transitions[target].copy(), suffix_links[target], lengths[state] + 1
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
    return transitions, suffix_links, lengths


def matching_statistics(
    automaton: Automaton, passages: Iterable[Sequence[int]]
) -> Iterator[int]:
    """Yield the length of the longest substring ending at each position that is in the shard."""
    transitions, suffix_links, lengths = automaton
    for passage in passages:
        state = length = 0
        for symbol in passage:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield length
