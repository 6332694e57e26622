'^' || $white_space || '|' || $white_space || '\z'
