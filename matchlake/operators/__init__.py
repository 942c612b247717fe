"""Generic DataFrame operators, independent of the match schema. All of them tolerate heavily skewed keys."""
