"""What every job needs from its surroundings: a session, shared files and scratch space."""
