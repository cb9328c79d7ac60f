FROM $replay_archive
