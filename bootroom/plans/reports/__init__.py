"""Squad, player, transfer and scouting reports, based on one snapshot per player and version."""
