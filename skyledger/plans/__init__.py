"""Jobs that wire sources, operators and storage together.

Each job takes a session and the folder of input tables and returns a
``DataFrame``."""
