"""A state machine of valid conversation turns, and minimum-cost repair of role sequences that violate it.

The state is the role of the current message. A conversation may begin with a system message. User and
assistant then alternate, a tool may respond to the assistant, and the final message must be from the assistant.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, TypeVar

START = "start"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TOOL = "tool"
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
# Names that datasets use for each role.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "ai", "bot", "gpt", "model"),
    TOOL: ("tool", "function"),
}

Choice = TypeVar("Choice")
# Maps the (start state, end state) of a sequence of turns to its minimum cost and the choice that achieves it.
TransitionTable = Mapping[tuple[str, str], tuple[int, Choice]]


class Repair(NamedTuple):
    """A turn's repair: empty messages inserted before it, its role, and whether it merges into the current message."""

    inserted: tuple[str, ...]
    role: str
    merged: bool


@dataclass(frozen=True)
class Costs:
    """Costs of merging a turn into the current message, inserting an empty message, and relabelling a known role."""

    merge: int = 2
    insertion: int = 3
    relabel: int = 5

    @cached_property
    def moves(self) -> dict[str | None, TransitionTable[Repair]]:
        """The transition table of minimum-cost repairs for each input role, with None for an unknown role."""
        return {
            input_role: dict(self._moves(input_role))
            for input_role in (*ROLE_ALIASES, None)
        }

    def best_end(self, path_costs: Mapping[str, int]) -> str:
        """Return the final state with the lowest total cost, including the insertions needed to end there."""
        return min(
            path_costs,
            key=lambda state: path_costs[state]
            + self.insertion * len(closing_roles(state)),
        )

    def _moves(
        self, input_role: str | None
    ) -> Iterator[tuple[tuple[str, str], tuple[int, Repair]]]:
        # Never relabel a turn as a system instruction or a tool result.
        roles = dict.fromkeys((USER, ASSISTANT, input_role or USER))
        for state in ALLOWED_TRANSITIONS:
            for role in roles:
                options = (
                    [(self.merge, Repair((), role, True))] if role == state else []
                )
                if (inserted := _roles_between(state, role)) is not None:
                    options.append(
                        (self.insertion * len(inserted), Repair(inserted, role, False))
                    )
                if options:
                    cost, repair = min(options)
                    yield (state, role), (
                        cost + self.relabel * (input_role not in (role, None)),
                        repair,
                    )


def cheapest_paths(
    state: str, steps: Iterable[TransitionTable[Choice]]
) -> dict[str, tuple[int, list[Choice]]]:
    """Return the minimum total cost and its choices for each state reachable from `state` after all `steps`."""
    # Store choices as a linked list to avoid copying when a path is extended.
    paths: dict[str, tuple[int, tuple | None]] = {state: (0, None)}
    for transitions in steps:
        next_paths: dict[str, tuple[int, tuple]] = {}
        for (source, target), (cost, choice) in transitions.items():
            if source in paths and (
                target not in next_paths
                or paths[source][0] + cost < next_paths[target][0]
            ):
                next_paths[target] = (
                    paths[source][0] + cost,
                    (paths[source][1], choice),
                )
        paths = next_paths
    return {
        end: (cost, _backtrack_choices(choices))
        for end, (cost, choices) in paths.items()
    }


def closing_roles(state: str) -> tuple[str, ...]:
    """Return the roles of the empty messages needed for a valid end to the conversation after `state`."""
    return () if state == ASSISTANT else (*_roles_between(state, ASSISTANT), ASSISTANT)


def _roles_between(state: str, role: str) -> tuple[str, ...] | None:
    """Return the shortest sequence of roles to insert between `state` and `role`, or None if `role` is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in ALLOWED_TRANSITIONS[path[-1]]
            if next_role not in path
        ]
    return None


def _backtrack_choices(node: tuple | None) -> list:
    choices = []
    while node:
        node, choice = node
        choices.append(choice)
    return choices[::-1]
