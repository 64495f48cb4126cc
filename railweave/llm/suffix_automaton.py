"""Online detection of squares (tandem repeats) in a word sequence, using a suffix automaton.

A *square* is a substring immediately followed by a copy of itself. Each automaton state represents a set of
suffixes and has a *colour*: the end position of their latest occurrence. The suffixes ending at a new word are
the states on one suffix-link path, which splits into single-colour segments. If the distance to a segment's last
end position is at most the length of its longest suffix, a square with that distance as its period ends here.

The segments are the preferred paths of a link-cut forest, so visiting and recolouring them is a single
*access* operation, which takes amortised logarithmic time (Sleator and Tarjan, JACM 1985).
"""

from array import array
from collections.abc import Hashable, Iterator, MutableSequence, Sequence

# The state of the empty suffix. It is never on a coloured path, so the forest also uses it as a null sentinel.
_ROOT_STATE = 0

# Use lists for speed up to this many words. Longer texts use arrays, which need far less memory.
_WORDS_IN_LISTS = 1 << 16


def find_leftmost_squares(words: Sequence[Hashable]) -> Iterator[tuple[int, int]]:
    """Yield the ``start`` and smallest ``period`` of every square that cannot be shifted left by one word.

    Each maximal repetition has exactly one such square. State ``n`` represents the first ``n`` words, and clones
    are numbered after the prefix states. All transitions into a state consume the same word, its *label*. Most
    states have one outgoing transition and store only its target; a transition table is allocated on branching.
    """
    prefixes = range(len(words) + 1)
    lengths = list(prefixes) if len(words) <= _WORDS_IN_LISTS else array("i", prefixes)
    labels = [None, *words]
    links = _init_state_table(lengths)
    single_target = lengths[1:] + lengths[:1]
    transitions: list[dict | None] = [None] * len(prefixes)
    transitions[_ROOT_STATE] = {}
    paths = ColouredPaths(lengths)
    for end, word in enumerate(words, 1):
        state, target = end - 1, end
        while target == end:
            state = links[state]
            if (outgoing := transitions[state]) is not None:
                target = outgoing.setdefault(word, end)
            elif labels[existing_target := single_target[state]] == word:
                target = existing_target
            else:
                transitions[state] = {
                    labels[existing_target]: existing_target,
                    word: end,
                }
            if state == _ROOT_STATE:
                break
        if target == end:
            continue

        link = target
        if lengths[target] > lengths[state] + 1:
            link = len(lengths)
            lengths.append(lengths[state] + 1)
            labels.append(word)
            links.append(links[target])
            single_target.append(single_target[target])
            transitions.append(transitions[target] and transitions[target].copy())
            links[target] = link
            paths.insert_above(target)
            # Redirect transitions to the clone. If a state branches, so do all of its suffix-link ancestors.
            while not transitions[state] and single_target[state] == target:
                single_target[state], state = link, links[state]
            while transitions[state] and transitions[state][word] == target:
                transitions[state][word], state = link, links[state]
        links[end] = link
        for period in paths.access(end, link):
            yield end - 2 * period, period


def _init_state_table(lengths: MutableSequence[int]) -> MutableSequence[int]:
    """Create a table of the same type and size as ``lengths``, filled with the root id (which equals its length)."""
    return lengths[:1] * len(lengths)


class ColouredPaths:
    """The suffix-link tree, decomposed into single-colour paths. Each path is a splay tree ordered by length.

    A path's ``colour`` and path-parent pointer (``above``) are valid only at the root of its splay tree.
    Initially each prefix is its own path, coloured with its end position.
    """

    def __init__(self, lengths: MutableSequence[int]):
        self.lengths = lengths
        self.colour = lengths[:]
        self.left, self.right, self.parent, self.above = (
            _init_state_table(lengths) for _ in range(4)
        )

    def insert_above(self, state: int) -> None:
        """Insert the new clone between ``state`` and its suffix link. The clone inherits the upper part of the path."""
        if self.parent[state]:
            self._splay(state)
        clone = len(self.colour)
        left_subtree = self.left[state]
        self.left.append(left_subtree)
        self.right.append(_ROOT_STATE)
        self.parent.append(_ROOT_STATE)
        self.above.append(self.above[state])
        self.colour.append(self.colour[state])
        self.parent[left_subtree] = self.above[state] = clone
        self.left[state] = _ROOT_STATE

    def access(self, end: int, link: int) -> list[int]:
        """Attach prefix state ``end`` as a child of ``link`` and recolour all of its suffixes with ``end``.

        Returns the periods of squares that end here and cannot be extended left. These come from segments whose
        length equals the distance to their last end position. A longer segment continues an already reported square.
        """
        right = self.right
        parent = self.parent
        path_parent = self.above
        colour = self.colour
        periods, child, state = [], end, link
        while state:
            if parent[state]:
                self._splay(state)
            if end - colour[state] == self.lengths[state]:
                periods.append(self.lengths[state])
            if detached := right[state]:
                parent[detached], path_parent[detached], colour[detached] = (
                    _ROOT_STATE,
                    state,
                    colour[state],
                )
            right[state], parent[child] = child, state
            child, state = state, path_parent[state]
        colour[child] = end
        return periods

    def _splay(self, state: int) -> None:
        """Rotate a state to the root of its splay tree, two levels at a time."""
        left, parent = self.left, self.parent
        while parent_state := parent[state]:
            if grandparent := parent[parent_state]:
                self._rotate(
                    parent_state
                    if (left[grandparent] == parent_state)
                    == (left[parent_state] == state)
                    else state
                )
            self._rotate(state)
            old_root = grandparent or parent_state
        self.above[state], self.colour[state] = (
            self.above[old_root],
            self.colour[old_root],
        )

    def _rotate(self, state: int) -> None:
        left = self.left
        right = self.right
        parent = self.parent
        parent_state = parent[state]
        grandparent = parent[parent_state]
        same_side, opposite_side = (
            (left, right) if left[parent_state] == state else (right, left)
        )
        same_side[parent_state] = inner_subtree = opposite_side[state]
        opposite_side[state] = parent[inner_subtree] = parent_state
        parent[parent_state], parent[state] = state, grandparent
        if grandparent:
            (left if left[grandparent] == parent_state else right)[grandparent] = state
