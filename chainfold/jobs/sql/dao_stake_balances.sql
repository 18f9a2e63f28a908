FROM stakes
