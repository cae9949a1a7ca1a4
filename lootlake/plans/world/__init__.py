"""The game world: rooms and zones, bases and zombies."""
