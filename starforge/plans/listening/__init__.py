"""The listening star (songplays, users, songs, artists, time) and its analyses."""
