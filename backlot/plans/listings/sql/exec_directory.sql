SELECT certno AS certificate, name AS executive, address AS residence FROM movieexec
