"""What every job needs from its surroundings: a session, folders and shared scratch space."""
