"""Reports on leagues, teams, referees and match change history."""
